-- uses: attach_schedule, calls
SELECT watch_id, snapshot_id, entity_pos, update_pos, stop_pos, call_pos,
       u.trip_id, u.station_id, stop_name, arrival_delay, departure_delay,
       CASE WHEN arrival_s < 86400
            THEN service_date + to_seconds(arrival_s) END AS scheduled_arrival,
       CASE WHEN departure_s < 86400
            THEN service_date + to_seconds(departure_s) END AS scheduled_departure,
       scheduled_arrival + to_seconds(arrival_delay) AS real_arrival,
       scheduled_departure + to_seconds(departure_delay) AS real_departure
FROM attach_schedule u LEFT JOIN calls ON src_pos = call_pos
