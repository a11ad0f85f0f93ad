-- uses: calls_at_stops, trip_endpoints
SELECT calls_at_stops.*
FROM calls_at_stops JOIN trip_endpoints USING (watch_id, trip_id)
WHERE NOT degenerate
