-- uses: observations, first_calls, first_trips
WITH gaps AS (
    SELECT route_id, direction_id, station_id,
           arrival_s - lag(arrival_s) OVER in_turn AS planned_s,
           arrival_s + delay_s - lag(arrival_s + delay_s) OVER in_turn AS real_s
    FROM observations JOIN first_calls USING (trip_id, station_id) JOIN first_trips USING (trip_id)
    WHERE delay_s BETWEEN -43199 AND 43199 AND arrival_s IS NOT NULL AND route_id IS NOT NULL
    WINDOW in_turn AS (
        PARTITION BY route_id, direction_id, station_id, start_date ORDER BY arrival_s, trip_id)
)
SELECT route_id, direction_id, station_id, count(*) AS n_gaps, avg(planned_s) AS mean_planned_gap_s,
       avg(abs(real_s - planned_s)) AS mean_deviation_s,
       count(*) FILTER (real_s < planned_s / 2) AS n_bunched
FROM gaps
WHERE planned_s BETWEEN 1 AND 3600
GROUP BY route_id, direction_id, station_id
