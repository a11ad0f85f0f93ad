-- uses: board_updates
SELECT trip_id, station_id, arrival_delay, departure_delay, captured_at, snapshot_id
FROM board_updates
QUALIFY row_number() OVER (
    PARTITION BY trip_id, station_id
    ORDER BY captured_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
