-- uses: delay_report, line_trip_ids
SELECT * FROM delay_report SEMI JOIN line_trip_ids USING (watch_id, trip_id)
