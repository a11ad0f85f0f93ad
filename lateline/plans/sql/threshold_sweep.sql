-- uses: watched_updates
SELECT w.watch_id, threshold_s,
       count(DISTINCT snapshot_id) AS n_alerts,
       count(DISTINCT (snapshot_id, trip_id)) FILTER (snapshot_id IS NOT NULL) AS n_trip_alerts,
       count(DISTINCT trip_id) AS n_trips
FROM (SELECT watch_id, unnest([60, 120, 180, 300, 600]) AS threshold_s FROM line_watches) w
LEFT JOIN watched_updates u ON u.watch_id = w.watch_id AND arrival_delay >= threshold_s
GROUP BY w.watch_id, threshold_s
