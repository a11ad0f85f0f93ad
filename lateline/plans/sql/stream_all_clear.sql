-- uses: forecasts
WITH readings AS (
    SELECT *, min(captured_at) FILTER (delay_s >= 120) OVER (
                  PARTITION BY start_date, trip_id, station_id) AS late_at
    FROM forecasts
)
SELECT start_date, trip_id, station_id, late_at,
       min(captured_at) FILTER (delay_s < 120 AND captured_at > late_at
                                AND captured_at <= late_at + INTERVAL 60 MINUTE) AS cleared_at
FROM readings
WHERE late_at IS NOT NULL
GROUP BY start_date, trip_id, station_id, late_at
