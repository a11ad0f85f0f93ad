-- uses: live_board
SELECT * FROM live_board WHERE arrival_delay >= 120
