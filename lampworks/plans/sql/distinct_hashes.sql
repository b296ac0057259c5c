WITH
last_line AS (
    SELECT catalog_name, max(source_pos) AS source_pos FROM catalog_sources GROUP BY catalog_name),
loaded AS (
    SELECT s.path, s.catalog_name, s.source_pos
    FROM catalog_sources s JOIN last_line m ON s.catalog_name = m.catalog_name AND s.source_pos = m.source_pos
    WHERE s.path IS NOT NULL),
kept AS (
    SELECT d.source_pos, l.listing_pos, d.catalog_name,
           CASE WHEN l.item_type IN ('bms', 'course') THEN l.item_type END AS item_type,
           NULLIF(l.item_id, '') AS item_id, NULLIF(l.item_hash, '') AS item_hash, l.level, l.title
    FROM catalog_listings l JOIN loaded d ON l.path = d.path)
SELECT DISTINCT item_hash FROM kept WHERE item_hash IS NOT NULL AND item_hash NOT IN ('', '0')
