-- uses: observations, trip_lines
WITH points AS (
    SELECT line_name,
           first(delay_s ORDER BY stop_sequence, station_id) AS x,
           last(delay_s ORDER BY stop_sequence, station_id) AS y
    FROM observations JOIN trip_lines USING (trip_id)
    WHERE delay_s BETWEEN -3600 AND 3600 AND stop_sequence IS NOT NULL
    GROUP BY line_name, start_date, trip_id
    HAVING count(*) >= 2
),
fits AS (
    SELECT line_name, count(*) AS n_runs,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept_s,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r2
    FROM points
    GROUP BY line_name
)
SELECT line_name, n_runs,
       CASE WHEN abs(slope) <= 1e-6 THEN 0 ELSE slope END AS slope,
       CASE WHEN abs(intercept_s) <= 1e-6 THEN 0 ELSE intercept_s END AS intercept_s,
       CASE WHEN abs(r2) <= 1e-6 THEN 0 ELSE r2 END AS r2
FROM fits
