-- uses: updates
WITH readings AS (
    SELECT start_date, trip_id, captured_at, max(arrival_delay) AS delay_s,
           row_number() OVER (
               PARTITION BY start_date, trip_id ORDER BY captured_at, snapshot_id) AS place
    FROM updates
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY start_date, trip_id, captured_at, snapshot_id
),
late AS (
    SELECT *, place - row_number() OVER (PARTITION BY start_date, trip_id ORDER BY place) AS island
    FROM readings
    WHERE delay_s >= 120
),
episodes AS (
    SELECT start_date, trip_id, min(captured_at) AS started_at, max(captured_at) AS last_late_at,
           count(*) AS n_readings, max(delay_s) AS peak_delay_s, max(place) + 1 AS place
    FROM late
    GROUP BY start_date, trip_id, island
)
SELECT start_date, trip_id,
       CAST(row_number() OVER (
           PARTITION BY start_date, trip_id ORDER BY place) AS INTEGER) AS episode_no,
       started_at, last_late_at, n_readings, peak_delay_s, captured_at AS recovered_at
FROM episodes LEFT JOIN readings USING (start_date, trip_id, place)
