WITH
reg_ranked AS (
    SELECT item_hash, item_type, item_id,
           row_number() OVER (PARTITION BY item_hash ORDER BY seq DESC) AS rn_last,
           min(seq) OVER (PARTITION BY item_hash) AS first_seq
    FROM hash_registry),
reg AS (SELECT item_hash, item_type, item_id, first_seq FROM reg_ranked WHERE rn_last = 1)
SELECT item_hash, item_type, item_id, CAST(row_number() OVER (ORDER BY first_seq) AS BIGINT) AS position FROM reg
