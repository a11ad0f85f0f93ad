-- uses: trip_endpoints
SELECT watch_id, trip_id FROM trip_endpoints WHERE degenerate
