-- uses: trips_on_routes
SELECT DISTINCT watch_id, trip_id FROM trips_on_routes WHERE trip_id IS NOT NULL
