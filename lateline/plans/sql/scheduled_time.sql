-- uses: live_board
SELECT watch_id, snapshot_id, entity_pos, update_pos, stop_pos, call_pos,
       scheduled_arrival, scheduled_departure
FROM live_board
