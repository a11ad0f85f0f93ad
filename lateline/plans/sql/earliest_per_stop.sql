-- uses: live_board
SELECT watch_id, snapshot_id, trip_id, station_id, real_arrival,
       entity_pos, update_pos, stop_pos, call_pos, stop_name, arrival_delay
FROM live_board
QUALIFY row_number() OVER (
    PARTITION BY watch_id, snapshot_id, trip_id, station_id
    ORDER BY real_arrival NULLS LAST, entity_pos, update_pos, stop_pos, call_pos) = 1
