SELECT watch_id, src_pos AS stop_pos, string_split(stop_id, ':')[1] AS station_id, stop_name
FROM stops
JOIN (SELECT DISTINCT watch_id, unnest(stop_names) AS stop_name FROM line_watches) USING (stop_name)
