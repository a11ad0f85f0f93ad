-- uses: delay_messages
WITH RECURSIVE pieces AS (
    SELECT watch_id, snapshot_id, 0 AS chunk_no, '' AS chunk, message AS rest FROM delay_messages
    UNION ALL
    SELECT watch_id, snapshot_id, chunk_no + 1, left(rest, size), substr(rest, size + 1)
    FROM (
        SELECT *,
               strpos(list_aggregate(list_reverse(string_split(left(rest, 2000), '')),
                                     'string_agg', ''), chr(10)) AS from_end,
               CASE WHEN length(rest) <= 2000 OR from_end = 0 THEN 2000
                    ELSE 2001 - from_end END AS size
        FROM pieces
        WHERE rest <> ''
    )
)
SELECT watch_id, snapshot_id, chunk_no,
       max(chunk_no) OVER (PARTITION BY watch_id, snapshot_id) AS n_chunks, chunk
FROM pieces
WHERE chunk_no > 0
