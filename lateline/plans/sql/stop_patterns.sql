-- uses: sequenced_calls, trip_lines
WITH patterns AS (
    SELECT trip_id, list(station_id ORDER BY place) AS stations
    FROM (SELECT * FROM sequenced_calls
          QUALIFY station_id
              IS DISTINCT FROM lag(station_id) OVER (PARTITION BY trip_id ORDER BY place))
    GROUP BY trip_id
)
SELECT line_name,
       CAST(row_number() OVER (
           PARTITION BY line_name ORDER BY count(*) DESC, min(trip_id)) AS INTEGER) AS pattern_rank,
       stations, count(*) AS n_trips, min(trip_id) AS example_trip_id
FROM patterns JOIN trip_lines USING (trip_id)
GROUP BY line_name, stations
