-- uses: delay_report
SELECT watch_id, snapshot_id, trip_id,
       first(stop_name ORDER BY stop_rank) AS start_name,
       last(stop_name ORDER BY stop_rank) AS end_name
FROM delay_report
GROUP BY watch_id, snapshot_id, trip_id
