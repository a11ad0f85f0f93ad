-- uses: updates
WITH late AS (
    SELECT station_id, captured_at, arrival_delay,
           captured_at > lag(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at)
               + INTERVAL 30 MINUTE AS opens
    FROM updates
    WHERE station_id IS NOT NULL AND arrival_delay >= 120
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY captured_at) AS n
    FROM late
)
SELECT station_id, min(captured_at) AS started_at, max(captured_at) AS ended_at,
       count(*) AS n_updates, max(arrival_delay) AS peak_delay_s
FROM numbered
GROUP BY station_id, n
