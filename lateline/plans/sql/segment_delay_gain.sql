-- uses: observations
WITH passages AS (
    SELECT lag(station_id) OVER run AS from_station, station_id AS to_station,
           lag(delay_s) OVER run AS before_s, CAST(delay_s AS BIGINT) AS after_s
    FROM observations
    WHERE stop_sequence IS NOT NULL
    WINDOW run AS (PARTITION BY start_date, trip_id ORDER BY stop_sequence, station_id)
)
SELECT from_station, to_station, count(*) AS n_passages,
       CAST(sum(after_s - before_s) AS BIGINT) AS total_gain_s,
       avg(after_s - before_s) AS mean_gain_s, max(after_s - before_s) AS max_gain_s,
       count(*) FILTER (before_s < 120 AND after_s >= 120) AS n_became_late
FROM passages
WHERE from_station IS NOT NULL
GROUP BY from_station, to_station
