WITH
reg_ranked AS (
    SELECT item_hash, item_type, item_id,
           row_number() OVER (PARTITION BY item_hash ORDER BY seq DESC) AS rn_last,
           min(seq) OVER (PARTITION BY item_hash) AS first_seq
    FROM hash_registry),
reg AS (SELECT item_hash, item_type, item_id, first_seq FROM reg_ranked WHERE rn_last = 1),
inverse AS (
    SELECT item_type, item_id, item_hash FROM (
        SELECT item_type, item_id, item_hash,
               row_number() OVER (PARTITION BY item_type, item_id ORDER BY first_seq DESC) AS rn
        FROM reg) WHERE rn = 1)
SELECT item_type, item_id, item_hash FROM inverse
