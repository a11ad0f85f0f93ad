-- uses: calls, line_trip_ids
SELECT watch_id, src_pos, trip_id, station_id, arrival_time, departure_time
FROM calls JOIN line_trip_ids USING (trip_id)
