-- The stored windows that have a level.
-- uses: newest_windows
SELECT * EXCLUDE (publish_ts) FROM newest_windows WHERE pollution_level IS NOT NULL
