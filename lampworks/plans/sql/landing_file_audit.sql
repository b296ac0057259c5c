WITH
landed AS (
    SELECT file_name, item_type, item_id, landed_at FROM ranking_rows
    UNION ALL SELECT file_name, item_type, item_id, landed_at FROM ranking_detail_rows),
parts AS (
    SELECT *, string_split(file_name, '/') AS seg FROM landed)
SELECT file_name, seg[-3] AS item_type, seg[-2] AS item_id,
       TRY_CAST(NULLIF(regexp_extract(seg[-1], '^page-(\d+)', 1), '') AS BIGINT) AS page,
       CAST(count(*) AS BIGINT) AS rows, max(landed_at) AS landed_at,
       CAST(count(*) FILTER (WHERE item_type IS DISTINCT FROM seg[-3] OR item_id IS DISTINCT FROM seg[-2]) AS BIGINT) AS mismatched
FROM parts GROUP BY file_name, seg
