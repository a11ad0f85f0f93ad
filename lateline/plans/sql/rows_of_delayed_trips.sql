-- uses: live_board, delayed_trip_ids
SELECT * FROM live_board SEMI JOIN delayed_trip_ids USING (watch_id, snapshot_id, trip_id)
