"""Analytics on the stored history: delay trends, punctuality and data quality."""
