-- uses: line_schedule
SELECT *, CAST(row_number() OVER (PARTITION BY watch_id ORDER BY src_pos) AS INTEGER) AS row_no
FROM line_schedule
QUALIFY row_no <= 5
