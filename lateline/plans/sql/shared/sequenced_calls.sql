-- The calls with a trip, a station and a sequence, numbered along their trip.
-- uses: calls
SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY sequence_no, src_pos) AS place
FROM calls
WHERE trip_id IS NOT NULL AND station_id IS NOT NULL AND sequence_no IS NOT NULL
