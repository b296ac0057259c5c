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
    FROM catalog_listings l JOIN loaded d ON l.path = d.path),
reg_ranked AS (
    SELECT item_hash, item_type, item_id,
           row_number() OVER (PARTITION BY item_hash ORDER BY seq DESC) AS rn_last,
           min(seq) OVER (PARTITION BY item_hash) AS first_seq
    FROM hash_registry),
reg AS (SELECT item_hash, item_type, item_id, first_seq FROM reg_ranked WHERE rn_last = 1),
resolved AS (
    SELECT k.source_pos, k.listing_pos, k.catalog_name,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_type ELSE k.item_type END AS item_type,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_id ELSE k.item_id END AS item_id,
           k.item_hash, k.level, k.title
    FROM kept k LEFT JOIN reg r ON k.item_hash = r.item_hash)
SELECT listing_pos, catalog_name, item_type, item_id, item_hash, level, title FROM (
    SELECT *, row_number() OVER (PARTITION BY item_type, item_id ORDER BY source_pos, listing_pos) AS rn
    FROM resolved) WHERE rn = 1
