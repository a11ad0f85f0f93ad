-- uses: calls
WITH checked AS (
    SELECT 'routes' AS table_name, src_pos, [
        CASE WHEN route_id IS NULL THEN 'missing_id'
             WHEN src_pos > min(src_pos) OVER (PARTITION BY route_id) THEN 'repeated_key' END
    ] AS problems
    FROM routes
    UNION ALL
    SELECT 'trips', src_pos, [
        CASE WHEN trip_id IS NULL OR route_id IS NULL THEN 'missing_id' END,
        CASE WHEN trip_id IS NOT NULL AND src_pos > min(src_pos) OVER (PARTITION BY trip_id)
             THEN 'repeated_key' END,
        CASE WHEN route_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = t.route_id)
             THEN 'unknown_route' END
    ]
    FROM trips t
    UNION ALL
    SELECT 'stops', src_pos, [
        CASE WHEN stop_id IS NULL THEN 'missing_id'
             WHEN src_pos > min(src_pos) OVER (PARTITION BY stop_id) THEN 'repeated_key' END
    ]
    FROM stops
    UNION ALL
    SELECT 'stop_times', src_pos, [
        CASE WHEN trip_id IS NULL OR stop_id IS NULL THEN 'missing_id' END,
        CASE WHEN trip_id IS NOT NULL AND stop_sequence IS NOT NULL
              AND src_pos > min(src_pos) OVER (PARTITION BY trip_id, stop_sequence)
             THEN 'repeated_key' END,
        CASE WHEN trip_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = c.trip_id)
             THEN 'unknown_trip' END,
        CASE WHEN stop_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = c.stop_id)
             THEN 'unknown_stop' END,
        CASE WHEN (arrival_time IS NOT NULL AND arrival_s IS NULL)
               OR (departure_time IS NOT NULL AND departure_s IS NULL) THEN 'bad_time' END,
        CASE WHEN departure_s < arrival_s THEN 'departs_before_arrival' END,
        CASE WHEN trip_id IS NOT NULL AND sequence_no < lag(sequence_no) OVER (
                 PARTITION BY trip_id, sequence_no IS NULL ORDER BY src_pos)
             THEN 'out_of_order' END
    ]
    FROM calls c
)
SELECT * FROM (SELECT table_name, src_pos, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
