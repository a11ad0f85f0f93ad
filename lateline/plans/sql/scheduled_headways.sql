-- uses: calls, first_trips
WITH departures AS (
    SELECT route_id, service_id, direction_id, station_id, departure_s,
           departure_s - lag(departure_s) OVER (
               PARTITION BY route_id, service_id, direction_id, station_id ORDER BY departure_s
           ) AS gap_s
    FROM calls JOIN first_trips USING (trip_id)
    WHERE route_id IS NOT NULL AND station_id IS NOT NULL AND departure_s IS NOT NULL
    GROUP BY route_id, service_id, direction_id, station_id, departure_s
)
SELECT route_id, service_id, direction_id, station_id, count(*) AS n_departures,
       min(departure_s) AS first_s, max(departure_s) AS last_s, max(gap_s) AS max_gap_s,
       sum(CAST(gap_s AS BIGINT) * gap_s) / (2 * sum(gap_s)) AS mean_wait_s
FROM departures
GROUP BY route_id, service_id, direction_id, station_id
