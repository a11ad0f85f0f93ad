-- Each update once.
-- uses: sent_updates
SELECT DISTINCT * FROM sent_updates
