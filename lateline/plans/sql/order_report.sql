-- uses: earliest_per_stop
SELECT *,
       CAST(row_number() OVER (
           PARTITION BY watch_id, snapshot_id, trip_id
           ORDER BY real_arrival NULLS LAST, entity_pos, update_pos, stop_pos, call_pos
       ) AS INTEGER) AS stop_rank
FROM earliest_per_stop
