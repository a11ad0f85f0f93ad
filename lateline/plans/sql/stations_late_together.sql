-- uses: observations
WITH late AS (
    SELECT *, count(*) OVER (PARTITION BY station_id) AS n_here,
           count(DISTINCT (start_date, trip_id)) OVER () AS n_baskets
    FROM observations
    WHERE delay_s >= 120
)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS n_both,
       n_both / a.n_here AS confidence, confidence / (b.n_here / a.n_baskets) AS lift
FROM late a JOIN late b USING (start_date, trip_id)
WHERE a.station_id <> b.station_id
GROUP BY a.station_id, b.station_id, a.n_here, b.n_here, a.n_baskets
HAVING n_both >= 3 AND n_both * 1000 >= a.n_baskets
