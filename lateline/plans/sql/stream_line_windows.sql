-- uses: updates, trip_lines
WITH windowed AS (
    SELECT line_name, arrival_delay,
           to_timestamp((floor(epoch(captured_at) / 900) - unnest([0, 1, 2, 3])) * 900)
               AS window_start
    FROM updates JOIN trip_lines USING (trip_id)
    WHERE arrival_delay IS NOT NULL
)
SELECT window_start, line_name, count(*) AS n_updates,
       count(*) FILTER (arrival_delay >= 120) AS n_late,
       avg(arrival_delay) AS mean_delay_s, max(arrival_delay) AS max_delay_s
FROM windowed
GROUP BY window_start, line_name
