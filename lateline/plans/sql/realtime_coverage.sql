-- uses: trip_lines, calls, sent_updates
WITH planned AS (
    SELECT DISTINCT line_name, trip_id, station_id FROM trip_lines LEFT JOIN calls USING (trip_id)
)
SELECT line_name, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT trip_id) FILTER (trip_seen) AS n_trips_seen,
       count(station_id) AS n_calls, count(call_seen) AS n_calls_seen,
       n_calls_seen / nullif(n_calls, 0) AS coverage
FROM planned
LEFT JOIN (SELECT DISTINCT trip_id, true AS trip_seen FROM sent_updates) USING (trip_id)
LEFT JOIN (SELECT DISTINCT trip_id, station_id, true AS call_seen FROM sent_updates)
    USING (trip_id, station_id)
GROUP BY line_name
