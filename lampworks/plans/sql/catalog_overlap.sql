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
lk_latest AS (
    SELECT item_hash, response FROM (
        SELECT *, row_number() OVER (PARTITION BY item_hash ORDER BY looked_up_at DESC, lookup_pos DESC) AS rn
        FROM hash_lookups) WHERE rn = 1),
answers AS (
    SELECT item_hash, response,
           CASE WHEN json_valid(response) THEN (
               CASE WHEN json_type(response) = 'ARRAY' AND json_array_length(response) = 2
                         AND json_type(response, '$[0]') = 'VARCHAR' AND json_type(response, '$[1]') = 'VARCHAR'
                         AND json_extract_string(response, '$[0]') IN ('bms', 'course') THEN 'found'
                    WHEN json_type(response) = 'NULL' THEN 'unknown'
                    ELSE 'malformed' END)
           ELSE 'malformed' END AS status
    FROM lk_latest),
parsed AS (
    SELECT item_hash,
           CASE WHEN status = 'found' THEN json_extract_string(response, '$[0]') END AS item_type,
           CASE WHEN status = 'found' THEN json_extract_string(response, '$[1]') END AS item_id,
           status
    FROM answers),
mentioned AS (
    SELECT DISTINCT item_hash FROM kept WHERE item_hash IS NOT NULL AND item_hash NOT IN ('', '0')),
unknown AS (
    SELECT item_hash FROM mentioned WHERE item_hash NOT IN (SELECT item_hash FROM hash_registry)),
added AS (
    SELECT u.item_hash, p.item_type, p.item_id
    FROM unknown u JOIN parsed p ON u.item_hash = p.item_hash AND p.status = 'found'),
refreshed AS (
    SELECT item_hash, item_type, item_id, 0 AS grp, first_seq AS ord FROM reg
    UNION ALL
    SELECT item_hash, item_type, item_id, 1 AS grp, NULL AS ord FROM added),
resolved AS (
    SELECT k.source_pos, k.listing_pos, k.catalog_name,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_type ELSE k.item_type END AS item_type,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_id ELSE k.item_id END AS item_id,
           k.item_hash, k.level, k.title
    FROM kept k LEFT JOIN refreshed r ON k.item_hash = r.item_hash),
levels AS (
    SELECT item_type, item_id, catalog_name, level FROM resolved
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL),
listed AS (SELECT DISTINCT item_type, item_id FROM levels),
ci AS (SELECT DISTINCT catalog_name, item_type, item_id FROM levels),
sizes AS (SELECT catalog_name, count(*) AS n FROM ci GROUP BY catalog_name),
shared AS (
    SELECT a.catalog_name AS catalog_a, b.catalog_name AS catalog_b, count(*) AS shared
    FROM ci a JOIN ci b ON a.item_type = b.item_type AND a.item_id = b.item_id AND a.catalog_name < b.catalog_name
    GROUP BY a.catalog_name, b.catalog_name)
SELECT s.catalog_a, s.catalog_b, CAST(s.shared AS BIGINT) AS shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM shared s JOIN sizes na ON s.catalog_a = na.catalog_name JOIN sizes nb ON s.catalog_b = nb.catalog_name
