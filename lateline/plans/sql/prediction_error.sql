-- uses: forecasts, observations
SELECT f.feed_id,
       CAST(least((epoch_us(o.captured_at) - epoch_us(f.captured_at)) // 900000000 * 15, 60)
            AS INTEGER) AS lead_min,
       count(*) AS n_forecasts,
       avg(CAST(f.delay_s AS BIGINT) - o.delay_s) AS mean_error_s,
       avg(abs(CAST(f.delay_s AS BIGINT) - o.delay_s)) AS mean_abs_error_s,
       count(*) FILTER (f.delay_s >= 120 AND o.delay_s < 120) AS n_false_alarms,
       count(*) FILTER (f.delay_s < 120 AND o.delay_s >= 120) AS n_misses
FROM forecasts f JOIN observations o USING (start_date, trip_id, station_id)
WHERE f.captured_at < o.captured_at
GROUP BY ALL
