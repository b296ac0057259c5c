WITH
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
found AS (SELECT item_hash, item_type, item_id FROM parsed WHERE status = 'found'),
merged AS (
    SELECT coalesce(l.item_hash, r.item_hash) AS item_hash,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_type ELSE l.item_type END AS item_type,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_id ELSE l.item_id END AS item_id,
           CASE WHEN l.item_hash IS NULL THEN 1 ELSE 0 END AS grp, l.first_seq
    FROM reg l FULL OUTER JOIN found r ON l.item_hash = r.item_hash)
SELECT item_hash, item_type, item_id,
       CAST(row_number() OVER (ORDER BY grp, first_seq, item_hash) AS BIGINT) AS position
FROM merged
