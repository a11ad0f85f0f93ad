-- uses: watched_stops, line_schedule
SELECT watch_id,
       (SELECT count(*) FROM watched_stops s WHERE s.watch_id = w.watch_id) AS n_stops,
       (SELECT count(*) FROM line_schedule s WHERE s.watch_id = w.watch_id) AS n_calls
FROM line_watches w
