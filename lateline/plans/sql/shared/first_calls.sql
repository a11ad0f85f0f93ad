-- Each trip's first call, in file order, at each of its stations.
-- uses: calls
SELECT * FROM calls
QUALIFY row_number() OVER (PARTITION BY trip_id, station_id ORDER BY src_pos) = 1
