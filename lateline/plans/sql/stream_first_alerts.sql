-- uses: forecasts, watched_stations
SELECT watch_id, start_date, trip_id, snapshot_id, captured_at, station_id, delay_s
FROM forecasts JOIN watched_stations USING (station_id)
WHERE delay_s >= 120
QUALIFY row_number() OVER (
    PARTITION BY watch_id, start_date, trip_id
    ORDER BY captured_at, snapshot_id, entity_pos, update_pos) = 1
