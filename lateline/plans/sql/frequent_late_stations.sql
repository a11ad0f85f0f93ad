-- uses: sent_updates
SELECT station_id, count(*) AS n_late, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM sent_updates
WHERE station_id IS NOT NULL AND arrival_delay >= 120
GROUP BY station_id
QUALIFY n_late * 100 >= n_total
