"""Readers for Parquet tables, timetable ZIPs and CSVs, realtime messages and watch settings."""
