-- uses: live_board
SELECT real_arrival, coalesce(strftime(real_arrival, '%H:%M'), 'N/A') AS arrival_label,
       count(*) AS n_rows
FROM live_board
GROUP BY real_arrival
