-- uses: board_updates
SELECT snapshot_id,
       CAST(row_number() OVER (
           PARTITION BY snapshot_id ORDER BY entity_pos, update_pos) AS INTEGER) AS row_no,
       trip_id, station_id, arrival_delay, departure_delay
FROM board_updates
QUALIFY row_no <= 5
