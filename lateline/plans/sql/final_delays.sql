-- uses: forecasts
SELECT start_date, trip_id, station_id,
       first(arrival_delay ORDER BY captured_at, snapshot_id, entity_pos, update_pos)
           AS first_delay_s,
       last(arrival_delay ORDER BY captured_at, snapshot_id, entity_pos, update_pos) AS delay_s,
       max(arrival_delay) AS max_delay_s,
       max(captured_at) AS last_captured_at,
       count(*) AS n_updates
FROM forecasts
GROUP BY start_date, trip_id, station_id
