-- The line of each trip that has one.
-- uses: first_trips
SELECT trip_id, route_short_name AS line_name
FROM first_trips
JOIN (SELECT * FROM routes QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY src_pos) = 1)
    USING (route_id)
WHERE route_short_name IS NOT NULL
