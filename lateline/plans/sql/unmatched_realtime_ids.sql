-- uses: board_updates, calls
WITH judged AS (
    SELECT *,
           CASE WHEN trip_id = '' OR station_id = '' THEN 'missing_id'
                WHEN NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = u.trip_id)
                    THEN 'unknown_trip'
                WHEN NOT EXISTS (SELECT 1 FROM stops s
                                 WHERE string_split(s.stop_id, ':')[1] = u.station_id)
                    THEN 'unknown_station'
                WHEN NOT EXISTS (SELECT 1 FROM calls c
                                 WHERE c.trip_id = u.trip_id AND c.station_id = u.station_id)
                    THEN 'off_route' END AS problem
    FROM board_updates u
)
SELECT feed_id, problem,
       CASE problem WHEN 'missing_id' THEN '' WHEN 'unknown_station' THEN station_id
                    ELSE trip_id END AS unmatched_id,
       count(*) AS n_updates, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
