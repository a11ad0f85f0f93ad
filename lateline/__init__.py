"""Delay reports, alerts and punctuality analytics for GTFS and GTFS-Realtime data, on Spark."""
