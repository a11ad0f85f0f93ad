-- uses: attach_stop_names
SELECT * FROM attach_stop_names WHERE stop_name IS NOT NULL
