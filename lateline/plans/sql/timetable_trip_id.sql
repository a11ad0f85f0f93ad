SELECT u.trip_id AS sent_trip_id, string_split(u.trip_id, ':')[-1] AS trip_id, count(*) AS n_rows
FROM stop_updates u
GROUP BY u.trip_id
