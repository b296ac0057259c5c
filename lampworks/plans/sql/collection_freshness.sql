WITH
landed AS (
    SELECT item_type, item_id, landed_at FROM ranking_rows
    UNION ALL SELECT item_type, item_id, landed_at FROM ranking_detail_rows),
per_item AS (
    SELECT item_type, item_id, max(landed_at) AS last_landed,
           CAST(count(DISTINCT CAST(landed_at AS DATE)) AS BIGINT) AS collections
    FROM landed GROUP BY item_type, item_id)
SELECT item_type, item_id, last_landed, collections,
       CAST(floor(epoch_us(TIMESTAMP '2021-01-01 00:00:00' - last_landed) / 86400000000.0) AS INTEGER) AS age_days,
       floor(epoch_us(TIMESTAMP '2021-01-01 00:00:00' - last_landed) / 86400000000.0) > 180 AS stale
FROM per_item
