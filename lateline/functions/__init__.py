"""Column expressions for ids, times, delays and message text. All of them run in the JVM."""
