-- uses: sent_updates, first_trips, calls, trip_lines
WITH valid_dates AS (
    SELECT day, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS service_date
    FROM (SELECT start_date AS day FROM stop_updates
          UNION SELECT start_date FROM calendar UNION SELECT end_date FROM calendar)
    WHERE regexp_full_match(day, '[0-9]{8}') AND day >= '0001' AND service_date IS NOT NULL
), days AS (
    SELECT * FROM valid_dates WHERE day IN (SELECT start_date FROM stop_updates)
), patterns AS (
    SELECT * FROM calendar
    QUALIFY row_number() OVER (PARTITION BY feed_id, service_id ORDER BY src_pos) = 1
), exceptions AS (
    SELECT feed_id, service_id, date AS day, arg_min(exception_type, src_pos) = '1' AS added
    FROM calendar_dates WHERE exception_type IN ('1', '2') GROUP BY ALL
), planned AS (
    SELECT trip_id, feed_id, service_date
    FROM first_trips CROSS JOIN days
    LEFT JOIN patterns USING (feed_id, service_id)
    LEFT JOIN exceptions USING (feed_id, service_id, day)
    WHERE coalesce(
        added,
        start_date IN (SELECT day FROM valid_dates) AND end_date IN (SELECT day FROM valid_dates)
        AND day BETWEEN start_date AND end_date
        AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
            = '1')
), seen AS (
    SELECT DISTINCT trip_id, service_date, true AS seen
    FROM sent_updates JOIN days ON start_date = day
    WHERE trip_id IS NOT NULL
), polled AS (
    SELECT DISTINCT trip_id, service_date, true AS polled
    FROM planned
    JOIN (SELECT trip_id, min(arrival_s) AS first_s, max(arrival_s) AS last_s
          FROM calls GROUP BY trip_id) USING (trip_id)
    JOIN (SELECT DISTINCT feed_id, timezone('Europe/Zurich', captured_at) AS polled_at
          FROM stop_updates) USING (feed_id)
    WHERE polled_at BETWEEN service_date + to_seconds(first_s) AND service_date + to_seconds(last_s)
)
SELECT line_name, service_date, count(feed_id) AS n_planned,
       count(feed_id) FILTER (seen.seen) AS n_seen,
       count(*) FILTER (seen.seen IS NULL AND polled.polled) AS n_silent,
       count(*) FILTER (seen.seen IS NULL AND polled.polled IS NULL) AS n_unpolled,
       count(*) - count(feed_id) AS n_unplanned
FROM planned
LEFT JOIN polled USING (trip_id, service_date)
FULL JOIN seen USING (trip_id, service_date)
LEFT JOIN trip_lines USING (trip_id)
GROUP BY line_name, service_date
