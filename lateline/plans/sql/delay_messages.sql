-- uses: message_lines, report_endpoints
SELECT watch_id, snapshot_id, count(DISTINCT trip_id) AS n_trips,
       '🚄 **Active ' || line_name || ' trips with delays**:' || chr(10) || string_agg(
           CASE WHEN stop_rank = 1
                THEN chr(10) || '**From ' || start_name || ' to ' || end_name || '**' || chr(10)
                ELSE '' END || line,
           '' ORDER BY trip_id, stop_rank) AS message
FROM message_lines
JOIN report_endpoints USING (watch_id, snapshot_id, trip_id)
JOIN line_watches USING (watch_id)
GROUP BY watch_id, snapshot_id, line_name
