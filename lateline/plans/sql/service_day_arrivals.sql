-- uses: updates, calls
SELECT snapshot_id, entity_pos, update_pos, trip_id, station_id, src_pos AS call_pos,
       try_strptime(start_date, '%Y%m%d') + to_seconds(arrival_s) AS scheduled_arrival,
       CASE WHEN arrival.time BETWEEN 1 AND 4000000000
            THEN timezone('Europe/Zurich', to_timestamp(arrival.time))
            ELSE scheduled_arrival + to_seconds(arrival_delay) END AS expected_arrival
FROM updates u JOIN calls c USING (trip_id, station_id)
WHERE regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
  AND try_strptime(start_date, '%Y%m%d') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, entity_pos, update_pos
    ORDER BY coalesce(c.stop_sequence = CAST(u.stop_sequence AS VARCHAR), false) DESC, src_pos) = 1
