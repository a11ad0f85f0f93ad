-- uses: updates
WITH running AS (
    SELECT snapshot_id, route_short_name AS line_name, trip_id,
           max(coalesce(arrival_delay, 0)) AS delay_s
    FROM updates JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE route_short_name IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_id, line_name, count(*) AS n_trips, count(*) FILTER (delay_s >= 120) AS n_delayed,
       max(delay_s) AS max_delay_s, first(trip_id ORDER BY delay_s DESC, trip_id) AS worst_trip_id
FROM running
GROUP BY snapshot_id, line_name
