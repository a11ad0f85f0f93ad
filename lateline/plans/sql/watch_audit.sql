-- uses: watched_stops, calls_of_trips
WITH entries AS (
    SELECT watch_id, stop_name,
           count(DISTINCT s.station_id) AS n_stations, count(DISTINCT trip_id) AS n_line_trips
    FROM (SELECT watch_id, unnest(stop_names) AS stop_name FROM line_watches)
    LEFT JOIN watched_stops s USING (watch_id, stop_name)
    LEFT JOIN calls_of_trips USING (watch_id, station_id)
    WHERE stop_name IS NOT NULL
    GROUP BY watch_id, stop_name
),
-- DuckDB counts edits in bytes, so both names are respelt with one byte per code point: its place
-- among the distinct code points of the listed name, of which there may be up to 126.
distances AS (
    SELECT e.stop_name, s.stop_name AS candidate,
           levenshtein(
               array_to_string([chr(1 + list_position(letters, c))
                                FOR c IN regexp_extract_all(e.stop_name, '(?s).')], ''),
               array_to_string([chr(1 + coalesce(list_position(letters, c), 0))
                                FOR c IN regexp_extract_all(s.stop_name, '(?s).')], '')
           ) AS edits
    FROM (SELECT *, list_distinct(regexp_extract_all(stop_name, '(?s).')) AS letters
          FROM entries WHERE n_stations = 0) e,
         (SELECT DISTINCT stop_name FROM stops
          WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL) s
)
SELECT *,
       CASE WHEN n_stations = 0 THEN 'unknown_name'
            WHEN n_line_trips = 0 THEN 'not_served' ELSE 'ok' END AS status,
       (SELECT first(candidate ORDER BY edits, candidate)
        FROM distances d WHERE d.stop_name = e.stop_name) AS suggestion
FROM entries e
