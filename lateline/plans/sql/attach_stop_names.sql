-- uses: board_updates, watched_stops
SELECT station_id, snapshot_id, entity_pos, update_pos, service_date, trip_id,
       arrival_delay, departure_delay, watch_id, stop_pos, stop_name
FROM board_updates LEFT JOIN watched_stops USING (station_id)
