-- uses: board_updates
SELECT snapshot_id, entity_pos, update_pos, arrival_delay, departure_delay FROM board_updates
