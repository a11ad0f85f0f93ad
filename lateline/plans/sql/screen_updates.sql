-- uses: updates, service_day_arrivals
SELECT snapshot_id, entity_pos, update_pos, 'bad_date' AS problem
FROM updates
WHERE (regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
       AND try_strptime(start_date, '%Y%m%d') IS NOT NULL) IS NOT TRUE
UNION ALL
SELECT snapshot_id, entity_pos, update_pos, 'wrong_day'
FROM updates
WHERE arrival_delay NOT BETWEEN -43199 AND 43199 OR departure_delay NOT BETWEEN -43199 AND 43199
UNION ALL
SELECT snapshot_id, entity_pos, update_pos, 'no_event'
FROM updates
WHERE coalesce(arrival.delay, arrival.time, departure.delay, departure.time) IS NULL
  AND coalesce(schedule_relationship, '') NOT IN ('SKIPPED', 'NO_DATA')
UNION ALL
SELECT DISTINCT snapshot_id, u.entity_pos, u.update_pos, 'repeated_run'
FROM updates u JOIN updates earlier USING (snapshot_id, start_date, trip_id)
WHERE earlier.entity_pos < u.entity_pos
UNION ALL
SELECT snapshot_id, entity_pos, update_pos, 'out_of_order'
FROM updates
WHERE stop_sequence IS NOT NULL
QUALIFY stop_sequence
    <= lag(stop_sequence) OVER (PARTITION BY snapshot_id, entity_pos ORDER BY update_pos)
UNION ALL
SELECT snapshot_id, entity_pos, update_pos, 'runs_backward'
FROM service_day_arrivals
WHERE expected_arrival IS NOT NULL
QUALIFY expected_arrival
    < lag(expected_arrival) OVER (PARTITION BY snapshot_id, entity_pos ORDER BY update_pos)
