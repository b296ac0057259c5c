WITH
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
    FROM answers)
SELECT item_hash, item_type, item_id, status FROM parsed
