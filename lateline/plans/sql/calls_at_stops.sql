-- uses: calls, watched_stations
SELECT watch_id, src_pos, trip_id, station_id, arrival_time, departure_time
FROM calls JOIN watched_stations USING (station_id)
