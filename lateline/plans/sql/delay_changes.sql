-- uses: board_updates
SELECT snapshot_id, entity_pos, update_pos, captured_at, start_date, trip_id, station_id,
       arrival_delay, departure_delay, lag(arrival_delay) OVER news AS previous_arrival_delay
FROM board_updates
WINDOW news AS (PARTITION BY start_date, trip_id, station_id
                ORDER BY captured_at, snapshot_id, entity_pos, update_pos)
QUALIFY arrival_delay IS DISTINCT FROM previous_arrival_delay
     OR departure_delay IS DISTINCT FROM lag(departure_delay) OVER news
