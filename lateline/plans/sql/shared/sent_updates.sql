-- All updates, copies included, with the timetable's trip id, a station and plain delays.
SELECT * REPLACE (string_split(trip_id, ':')[-1] AS trip_id),
       string_split(stop_id, ':')[1] AS station_id,
       arrival.delay AS arrival_delay,
       departure.delay AS departure_delay
FROM stop_updates
