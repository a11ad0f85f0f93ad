-- uses: observations
WITH trip_days AS (
    SELECT trip_id, service_date, max(delay_s) >= 120 AS late,
           row_number() OVER (PARTITION BY trip_id ORDER BY service_date) AS place
    FROM observations
    WHERE service_date IS NOT NULL
    GROUP BY trip_id, service_date
),
longest_streaks AS (
    SELECT trip_id, count(*) AS longest_streak, min(service_date) AS streak_start
    FROM (SELECT *, place - row_number() OVER (PARTITION BY trip_id ORDER BY place) AS island
          FROM trip_days WHERE late)
    GROUP BY trip_id, island
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY count(*) DESC, island) = 1
)
SELECT trip_id, count(*) AS n_days, count(*) FILTER (late) AS n_late_days,
       longest_streak, streak_start
FROM trip_days JOIN longest_streaks USING (trip_id)
GROUP BY trip_id, longest_streak, streak_start
HAVING n_days >= 3 AND 2 * n_late_days > n_days
