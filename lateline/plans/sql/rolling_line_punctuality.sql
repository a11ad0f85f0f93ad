-- uses: observations, trip_lines
WITH line_days AS (
    SELECT line_name, service_date, count(*) AS n_obs, count(*) FILTER (delay_s >= 120) AS n_late
    FROM observations JOIN trip_lines USING (trip_id)
    WHERE service_date IS NOT NULL
    GROUP BY line_name, service_date
),
looking_back AS (
    SELECT d.line_name, d.service_date, d.n_obs, d.service_date - past.service_date AS age,
           past.n_obs AS past_obs, past.n_late AS past_late
    FROM line_days d JOIN line_days past USING (line_name)
)
SELECT line_name, service_date, n_obs,
       CAST(sum(past_obs) FILTER (age BETWEEN 0 AND 6) AS BIGINT) AS n_obs_7d,
       sum(past_late) FILTER (age BETWEEN 0 AND 6) / n_obs_7d AS late_share_7d,
       sum(past_late) FILTER (age BETWEEN 7 AND 13)
           / sum(past_obs) FILTER (age BETWEEN 7 AND 13) AS late_share_prior_7d
FROM looking_back
GROUP BY line_name, service_date, n_obs
