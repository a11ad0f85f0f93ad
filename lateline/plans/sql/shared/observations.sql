-- The last forecast per run and station.
-- uses: forecasts
SELECT start_date, trip_id, station_id, delay_s, captured_at, snapshot_id, stop_sequence,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
            THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS service_date
FROM forecasts
QUALIFY row_number() OVER (
    PARTITION BY start_date, trip_id, station_id
    ORDER BY captured_at DESC, snapshot_id DESC, entity_pos DESC, update_pos DESC) = 1
