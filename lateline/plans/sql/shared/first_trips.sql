-- The first row of each trip.
SELECT * FROM trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY src_pos) = 1
