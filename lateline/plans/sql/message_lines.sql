-- uses: delay_report
SELECT watch_id, snapshot_id, trip_id, stop_rank,
       '- **' || stop_name || '**: Arrival: ' || arrival_label
           || ', Delay: +' || delay_min || ' min' || chr(10) AS line
FROM delay_report
