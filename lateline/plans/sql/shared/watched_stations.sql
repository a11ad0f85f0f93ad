-- The distinct stations of each watch.
-- uses: watched_stops
SELECT DISTINCT watch_id, station_id FROM watched_stops WHERE station_id IS NOT NULL
