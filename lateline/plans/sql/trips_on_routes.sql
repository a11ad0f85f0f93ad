-- uses: line_routes
SELECT watch_id, src_pos, route_id, trip_id FROM trips JOIN line_routes USING (route_id)
