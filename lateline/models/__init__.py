"""Delay models trained on historical data with Spark ML or plain aggregations."""
