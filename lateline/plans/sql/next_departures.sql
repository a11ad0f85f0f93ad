-- uses: live_board, service_date
WITH ahead AS (
    SELECT *
    FROM live_board JOIN service_date USING (snapshot_id)
    WHERE real_departure >= timezone('Europe/Zurich', captured_at)
    QUALIFY row_number() OVER (
        PARTITION BY watch_id, snapshot_id, station_id, trip_id
        ORDER BY real_departure, entity_pos, update_pos, stop_pos, call_pos) = 1
)
SELECT watch_id, snapshot_id, station_id,
       CAST(row_number() OVER (
           PARTITION BY watch_id, snapshot_id, station_id ORDER BY real_departure, trip_id
       ) AS INTEGER) AS departure_rank,
       trip_id, stop_name, real_departure, departure_delay
FROM ahead
QUALIFY departure_rank <= 3
