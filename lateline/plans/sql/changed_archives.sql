SELECT archive_id, feed_id, coalesce(content_length, 0) AS announced_length, stored_length,
       CASE WHEN stored_length IS NULL THEN 'new' ELSE 'resized' END AS reason
FROM feed_archives LEFT JOIN stored_archives USING (feed_id)
WHERE announced_length IS DISTINCT FROM stored_length
