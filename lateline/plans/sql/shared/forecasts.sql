-- The updates that give an arrival delay for a run at a station.
-- uses: updates
SELECT *, arrival_delay AS delay_s
FROM updates
WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND station_id IS NOT NULL
  AND arrival_delay IS NOT NULL
