WITH
landed AS (
    SELECT item_type, item_id, player_id, file_name, landed_at FROM ranking_rows
    UNION ALL
    SELECT item_type, item_id, player_id, file_name, landed_at FROM ranking_detail_rows),
gaps AS (
    SELECT *, lag(landed_at) OVER (PARTITION BY item_type, item_id ORDER BY landed_at) AS before FROM landed),
marked AS (
    SELECT *, CASE WHEN before IS NULL OR landed_at - before >= INTERVAL 24 HOURS THEN landed_at END AS start FROM gaps),
placed AS (
    SELECT *, max(start) OVER (PARTITION BY item_type, item_id ORDER BY landed_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS started_at,
           CAST(NULLIF(regexp_extract(file_name, 'page-([0-9]+)', 1), '') AS BIGINT) AS page
    FROM marked)
SELECT item_type, item_id, started_at, max(landed_at) AS ended_at, count(*) AS rows,
       count(DISTINCT file_name) AS files, count(DISTINCT player_id) AS players,
       max(page) - min(page) + 1 - count(DISTINCT page) AS missing_pages
FROM placed GROUP BY item_type, item_id, started_at
