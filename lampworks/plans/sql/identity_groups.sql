WITH RECURSIVE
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
links AS (
    SELECT DISTINCT item_hash, item_type, item_id FROM (
        SELECT item_hash, item_type, item_id FROM hash_registry
        UNION ALL SELECT item_hash, item_type, item_id FROM parsed WHERE status = 'found'
        UNION ALL SELECT item_hash, item_type, item_id FROM kept)
    WHERE item_hash NOT IN ('', '0') AND item_type NOT IN ('', '0') AND item_id NOT IN ('', '0')),
steps AS (
    SELECT DISTINCT a.item_type, a.item_id, b.item_type AS to_type, b.item_id AS to_id
    FROM links a JOIN links b ON a.item_hash = b.item_hash),
reach AS (
    SELECT item_type, item_id, to_type, to_id FROM steps
    UNION
    SELECT r.item_type, r.item_id, s.to_type, s.to_id
    FROM reach r JOIN steps s ON r.to_type = s.item_type AND r.to_id = s.item_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_type, item_id ORDER BY to_type, to_id) AS rn FROM reach),
named AS (SELECT item_type, item_id, to_type AS group_type, to_id AS group_id FROM ranked WHERE rn = 1),
sizes AS (
    SELECT group_type, group_id, count(DISTINCT l.item_type || ' ' || l.item_id) AS items, count(DISTINCT item_hash) AS hashes
    FROM links l JOIN named n ON l.item_type = n.item_type AND l.item_id = n.item_id
    GROUP BY group_type, group_id)
SELECT l.item_hash, l.item_type, l.item_id, n.group_type, n.group_id, s.items, s.hashes
FROM links l
JOIN named n ON l.item_type = n.item_type AND l.item_id = n.item_id
JOIN sizes s ON s.group_type = n.group_type AND s.group_id = n.group_id
