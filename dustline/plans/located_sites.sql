-- The sensors whose coordinates are usable, with their map cell.
-- uses: sites
SELECT *, floor(10 * north)::INTEGER AS cell_lat, floor(10 * east)::INTEGER AS cell_lon
FROM sites
WHERE north IS NOT NULL AND east IS NOT NULL AND (north <> 0 OR east <> 0)
