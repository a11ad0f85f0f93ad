-- uses: line_trip_ids, calls_at_stops
SELECT watch_id, trip_id,
       count(src_pos) AS n_calls,
       first(station_id ORDER BY src_pos) AS start_station,
       last(station_id ORDER BY src_pos) AS end_station,
       coalesce(start_station = end_station, false) AS degenerate
FROM line_trip_ids LEFT JOIN calls_at_stops USING (watch_id, trip_id)
GROUP BY watch_id, trip_id
