SELECT arrival_delay, CAST(floor(arrival_delay / 60) AS BIGINT) AS delay_min, count(*) AS n_rows
FROM (SELECT coalesce(arrival.delay, 0) AS arrival_delay FROM stop_updates)
GROUP BY arrival_delay
