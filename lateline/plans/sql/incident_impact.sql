-- uses: forecasts, trip_lines
WITH observed AS (
    SELECT * FROM forecasts
    QUALIFY row_number() OVER (
        PARTITION BY start_date, trip_id, station_id
        ORDER BY captured_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
), attributed AS (
    SELECT o.feed_id, l.line_name, start_date, trip_id, station_id, delay_s,
           first(incident_id ORDER BY started_at, incident_id) FILTER (
               started_at <= captured_at AND captured_at < ended_at
               AND (coalesce(len(station_ids), 0) = 0 OR list_contains(station_ids, station_id))
           ) AS incident_id
    FROM observed o JOIN trip_lines l USING (trip_id)
    LEFT JOIN incident_log USING (feed_id, line_name)
    WHERE delay_s BETWEEN -43199 AND 43199
    GROUP BY ALL
), usual AS (
    SELECT feed_id, line_name, list_sort(list(delay_s))[(count(*) + 1) // 2] AS usual_delay_s
    FROM attributed WHERE incident_id IS NULL GROUP BY feed_id, line_name
)
SELECT incident_id, cause, count(delay_s) AS n_obs,
       count(DISTINCT (start_date, trip_id)) FILTER (delay_s IS NOT NULL) AS n_runs,
       count(DISTINCT (start_date, trip_id)) FILTER (delay_s >= 120) AS n_late_runs,
       usual_delay_s, sum(delay_s - usual_delay_s)::BIGINT AS excess_delay_s
FROM incident_log
LEFT JOIN usual USING (feed_id, line_name)
LEFT JOIN attributed USING (incident_id)
GROUP BY incident_id, cause, usual_delay_s
