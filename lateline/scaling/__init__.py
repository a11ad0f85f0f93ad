"""Utilities for handling data skew, where one key accounts for a large share of all rows."""
