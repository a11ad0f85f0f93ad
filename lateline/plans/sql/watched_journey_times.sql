-- uses: line_schedule, first_calls, observations
WITH halts AS (
    SELECT watch_id, c.* FROM line_schedule JOIN first_calls c USING (src_pos)
),
journeys AS (
    SELECT a.watch_id, a.station_id AS from_station, b.station_id AS to_station,
           CAST(b.arrival_s - a.departure_s AS BIGINT) AS planned_s, delay_s
    FROM halts a
    JOIN halts b ON b.watch_id = a.watch_id AND b.trip_id = a.trip_id
                AND b.src_pos > a.src_pos AND b.arrival_s >= a.departure_s
    JOIN observations o ON o.trip_id = b.trip_id AND o.station_id = b.station_id
)
SELECT watch_id, from_station, to_station, count(*) AS n_journeys, avg(planned_s) AS mean_planned_s,
       list_sort(list(planned_s + delay_s))[(count(*) + 1) // 2] AS median_s,
       list_sort(list(planned_s + delay_s))[(95 * count(*) + 99) // 100] AS p95_s
FROM journeys
GROUP BY watch_id, from_station, to_station
