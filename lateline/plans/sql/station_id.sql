SELECT stop_id, string_split(stop_id, ':')[1] AS station_id, count(*) AS n_rows
FROM stop_updates
GROUP BY stop_id
