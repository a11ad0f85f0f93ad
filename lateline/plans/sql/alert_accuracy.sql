-- uses: stream_first_alerts, observations, watched_stations
WITH evidence AS (
    SELECT watch_id, start_date, trip_id, true AS verified,
           min(o.captured_at) FILTER (o.delay_s >= 120) AS confirmed_at
    FROM observations o
    JOIN watched_stations USING (station_id)
    JOIN stream_first_alerts a USING (watch_id, start_date, trip_id)
    WHERE o.captured_at > a.captured_at
    GROUP BY watch_id, start_date, trip_id
)
SELECT watch_id, count(trip_id) AS n_alerted_runs, count(confirmed_at) AS n_confirmed,
       count(verified) - count(confirmed_at) AS n_withdrawn,
       count(trip_id) - count(verified) AS n_unverified,
       avg((epoch_us(confirmed_at) - epoch_us(captured_at)) / 1e6) AS mean_notice_s
FROM line_watches
LEFT JOIN stream_first_alerts USING (watch_id)
LEFT JOIN evidence USING (watch_id, start_date, trip_id)
GROUP BY watch_id
