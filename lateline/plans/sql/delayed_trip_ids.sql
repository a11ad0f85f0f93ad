-- uses: late_arrivals
SELECT DISTINCT watch_id, snapshot_id, trip_id FROM late_arrivals
