-- Each update once, with absent ids as empty text and absent delays as 0.
-- uses: updates
SELECT * REPLACE (coalesce(trip_id, '') AS trip_id,
                  coalesce(station_id, '') AS station_id,
                  coalesce(arrival_delay, 0) AS arrival_delay,
                  coalesce(departure_delay, 0) AS departure_delay),
       CAST(timezone('Europe/Zurich', captured_at) AS DATE) AS service_date
FROM updates
