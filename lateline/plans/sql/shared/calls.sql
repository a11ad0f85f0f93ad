-- The stop times with their station, and with sequence and times as numbers where they are valid.
SELECT *,
       string_split(stop_id, ':')[1] AS station_id,
       CASE WHEN regexp_full_match(stop_sequence, '[0-9]{1,9}')
            THEN CAST(stop_sequence AS INTEGER) END AS sequence_no,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}(:[0-5]?[0-9]){2}')
            THEN CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600
               + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60
               + CAST(split_part(arrival_time, ':', 3) AS INTEGER) END AS arrival_s,
       CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}(:[0-5]?[0-9]){2}')
            THEN CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600
               + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
               + CAST(split_part(departure_time, ':', 3) AS INTEGER) END AS departure_s
FROM stop_times
