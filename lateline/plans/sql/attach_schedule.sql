-- uses: watched_updates, line_schedule
SELECT watch_id, trip_id, station_id, snapshot_id, entity_pos, update_pos, service_date,
       arrival_delay, departure_delay, stop_pos, stop_name,
       src_pos AS call_pos, arrival_time, departure_time
FROM watched_updates LEFT JOIN line_schedule USING (watch_id, trip_id, station_id)
