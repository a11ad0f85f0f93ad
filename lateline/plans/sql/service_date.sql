-- uses: board_updates
SELECT DISTINCT snapshot_id, captured_at, service_date FROM board_updates
