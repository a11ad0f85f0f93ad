SELECT DISTINCT watch_id, route_id
FROM line_watches JOIN routes ON route_short_name = line_name
WHERE route_id IS NOT NULL
