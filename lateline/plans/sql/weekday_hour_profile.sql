-- uses: observations, trip_lines, first_calls
SELECT line_name,
       CAST(isodow(service_date + to_seconds(arrival_s)) AS INTEGER) AS weekday,
       CAST(hour(service_date + to_seconds(arrival_s)) AS INTEGER) AS hour_of_day,
       count(*) AS n_obs, count(*) FILTER (delay_s >= 120) AS n_late, avg(delay_s) AS mean_delay_s
FROM observations JOIN trip_lines USING (trip_id) JOIN first_calls USING (trip_id, station_id)
WHERE service_date IS NOT NULL AND arrival_s IS NOT NULL
GROUP BY ALL
