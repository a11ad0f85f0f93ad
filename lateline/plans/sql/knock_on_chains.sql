-- uses: forecasts
WITH RECURSIVE hits AS (
    SELECT *, row_number() OVER (ORDER BY captured_at, snapshot_id, entity_pos, update_pos) AS place
    FROM forecasts
    WHERE delay_s >= 120
),
onsets AS (
    SELECT * FROM hits QUALIFY place = min(place) OVER (PARTITION BY start_date, trip_id)
),
parents AS (
    SELECT o.start_date, o.trip_id, o.station_id,
           h.start_date AS parent_date, h.trip_id AS parent_trip_id
    FROM onsets o
    LEFT JOIN hits h ON h.station_id = o.station_id AND h.captured_at < o.captured_at
                    AND h.captured_at >= o.captured_at - INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY o.start_date, o.trip_id ORDER BY h.place DESC) = 1
),
chains AS (
    SELECT start_date, trip_id, station_id,
           start_date AS root_start_date, trip_id AS root_trip_id, 0 AS depth
    FROM parents
    WHERE parent_trip_id IS NULL
    UNION ALL
    SELECT p.start_date, p.trip_id, p.station_id, root_start_date, root_trip_id, depth + 1
    FROM parents p JOIN chains c ON c.start_date = parent_date AND c.trip_id = parent_trip_id
)
SELECT * FROM chains
