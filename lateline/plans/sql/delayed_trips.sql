-- uses: late_arrivals
SELECT watch_id, snapshot_id, trip_id,
       count(DISTINCT station_id) AS n_late_stations, max(arrival_delay) AS max_delay_s
FROM late_arrivals
GROUP BY watch_id, snapshot_id, trip_id
