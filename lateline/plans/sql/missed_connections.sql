-- uses: first_calls, first_trips, observations
WITH halts AS (
    SELECT trip_id, station_id, route_id, arrival_s, departure_s
    FROM first_calls JOIN first_trips USING (trip_id)
),
connections AS (
    SELECT a.trip_id, a.station_id, a.arrival_s, b.trip_id AS onward_trip_id, b.departure_s
    FROM halts a
    JOIN halts b ON b.station_id = a.station_id AND b.route_id <> a.route_id
                AND b.departure_s BETWEEN a.arrival_s + 180 AND a.arrival_s + 1800
    QUALIFY row_number() OVER (
        PARTITION BY a.trip_id, a.station_id ORDER BY b.departure_s, b.trip_id) = 1
)
SELECT c.station_id, count(*) AS n_connections,
       count(*) FILTER (CAST(departure_s AS BIGINT) + greatest(coalesce(onward.delay_s, 0), 0)
                        - arrival_s - o.delay_s < 180) AS n_missed
FROM observations o
JOIN connections c ON c.trip_id = o.trip_id AND c.station_id = o.station_id
LEFT JOIN observations onward
    ON onward.start_date = o.start_date AND onward.trip_id = onward_trip_id
   AND onward.station_id = c.station_id
GROUP BY c.station_id
