-- uses: forecasts
WITH halts AS (
    SELECT station_id, greatest(departure_delay, 0) - greatest(arrival_delay, 0) AS overrun_s
    FROM forecasts
    WHERE departure_delay IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY start_date, trip_id, station_id
        ORDER BY captured_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
)
SELECT station_id, count(*) AS n_halts, count(*) FILTER (overrun_s > 0) AS n_overruns,
       avg(overrun_s) AS mean_overrun_s, max(overrun_s) AS max_overrun_s
FROM halts
GROUP BY station_id
