-- uses: order_report, delayed_trip_ids
SELECT watch_id, snapshot_id, trip_id, station_id, stop_rank, stop_name,
       coalesce(strftime(real_arrival, '%H:%M'), 'N/A') AS arrival_label,
       CAST(floor(arrival_delay / 60) AS BIGINT) AS delay_min
FROM order_report SEMI JOIN delayed_trip_ids USING (watch_id, snapshot_id, trip_id)
