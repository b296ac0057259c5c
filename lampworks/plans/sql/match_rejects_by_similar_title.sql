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
    FROM kept k LEFT JOIN reg r ON k.item_hash = r.item_hash),
plain AS (
    SELECT *, NULLIF(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')), '') AS plain_title
    FROM resolved),
known AS (
    SELECT DISTINCT plain_title, item_type, item_id FROM plain
    WHERE plain_title IS NOT NULL AND item_type IS NOT NULL AND item_id IS NOT NULL),
rejects AS (
    SELECT * FROM plain r WHERE (item_type IS NULL OR item_id IS NULL) AND plain_title IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.plain_title = r.plain_title
                      AND (r.item_type IS NULL OR r.item_type = k.item_type))),
titles AS (SELECT plain_title FROM known UNION SELECT plain_title FROM rejects),
pieces AS (
    SELECT DISTINCT plain_title, substring(plain_title, i, 3) AS piece
    FROM (SELECT plain_title, unnest(range(1, greatest(length(plain_title) - 1, 2))) AS i FROM titles)),
sizes AS (SELECT plain_title, count(*) AS n FROM pieces GROUP BY plain_title),
asked AS (SELECT DISTINCT plain_title FROM rejects),
shared AS (
    SELECT a.plain_title AS asked, b.plain_title AS found, count(*) AS both
    FROM asked q JOIN pieces a ON a.plain_title = q.plain_title JOIN pieces b ON a.piece = b.piece
    GROUP BY a.plain_title, b.plain_title),
scored AS (
    SELECT r.listing_pos, k.item_type, k.item_id, s.both / (x.n + y.n - s.both) AS similarity
    FROM rejects r
    JOIN shared s ON s.asked = r.plain_title
    JOIN known k ON k.plain_title = s.found AND (r.item_type IS NULL OR r.item_type = k.item_type)
    JOIN sizes x ON x.plain_title = s.asked
    JOIN sizes y ON y.plain_title = s.found),
best AS (SELECT listing_pos, max(similarity) AS similarity FROM scored WHERE similarity >= 0.6 GROUP BY listing_pos),
items AS (
    SELECT DISTINCT s.listing_pos, s.item_type, s.item_id
    FROM scored s JOIN best b ON s.listing_pos = b.listing_pos AND s.similarity = b.similarity)
SELECT r.listing_pos, r.catalog_name, r.title, max(b.similarity) AS similarity, count(i.item_id) AS candidates,
       CASE WHEN count(i.item_id) = 1 THEN min(i.item_type) END AS match_type,
       CASE WHEN count(i.item_id) = 1 THEN min(i.item_id) END AS match_id
FROM rejects r LEFT JOIN best b ON b.listing_pos = r.listing_pos LEFT JOIN items i ON i.listing_pos = r.listing_pos
GROUP BY r.listing_pos, r.catalog_name, r.title
