-- uses: observations, trip_lines
SELECT ['line_day', 'line', 'day', 'total'][grouping(line_name, start_date) + 1] AS level,
       line_name, start_date, count(*) AS n_obs, count(*) FILTER (delay_s >= 120) AS n_late,
       n_late / n_obs AS late_share,
       count(DISTINCT (start_date, trip_id)) AS n_runs,
       count(DISTINCT (start_date, trip_id)) FILTER (delay_s >= 120) AS n_late_runs
FROM observations LEFT JOIN trip_lines USING (trip_id)
GROUP BY CUBE (line_name, start_date)
HAVING count(*) > 0
