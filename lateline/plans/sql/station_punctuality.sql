-- uses: observations
WITH station_names AS (
    SELECT string_split(stop_id, ':')[1] AS station_id,
           first(stop_name ORDER BY src_pos) AS stop_name
    FROM stops
    WHERE stops.stop_name IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, stop_name, count(*) AS n_obs, count(*) FILTER (delay_s >= 120) AS n_late,
       n_late / n_obs AS late_share, avg(delay_s) AS mean_delay_s,
       list_sort(list(delay_s))[(count(*) + 1) // 2] AS median_delay_s,
       list_sort(list(delay_s))[(9 * count(*) + 9) // 10] AS p90_delay_s
FROM observations LEFT JOIN station_names USING (station_id)
GROUP BY station_id, stop_name
