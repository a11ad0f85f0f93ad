-- uses: observations, trip_lines
SELECT line_name,
       CAST(row_number() OVER (
           PARTITION BY line_name ORDER BY max(delay_s) DESC, start_date, trip_id
       ) AS INTEGER) AS run_rank,
       start_date, trip_id,
       first(o.station_id ORDER BY delay_s DESC, o.station_id) AS station_id,
       max(delay_s) AS max_delay_s
FROM observations o JOIN trip_lines USING (trip_id)
GROUP BY line_name, start_date, trip_id
HAVING max(delay_s) >= 120
QUALIFY run_rank <= 10
