WITH
landed AS (
    SELECT 'hash' AS route, file_name, item_type, item_id, landed_at FROM ranking_rows
    UNION ALL SELECT 'detail', file_name, item_type, item_id, landed_at FROM ranking_detail_rows)
SELECT route, CAST(landed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT (item_type, item_id)) AS BIGINT) AS items
FROM landed GROUP BY route, CAST(landed_at AS DATE)
