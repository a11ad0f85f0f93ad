-- uses: updates, calls
SELECT snapshot_id, src_pos AS call_pos, c.trip_id, c.stop_id, arrival_delay AS delay_s,
       u.stop_sequence < sequence_no AS carried
FROM updates u JOIN calls c ON c.trip_id = u.trip_id AND u.stop_sequence <= sequence_no
WHERE arrival_delay IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, src_pos
    ORDER BY u.stop_sequence DESC, entity_pos DESC, update_pos DESC) = 1
