WITH
counts AS (SELECT path, count(*) AS n FROM catalog_listings GROUP BY path),
last_pos AS (SELECT catalog_name, max(source_pos) AS mx FROM catalog_sources GROUP BY catalog_name)
SELECT s.source_pos, s.catalog_name, s.path, s.is_ladder, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       CASE WHEN s.path IS NULL THEN 'no_path' WHEN coalesce(c.n, 0) = 0 THEN 'missing'
            WHEN s.source_pos < m.mx THEN 'shadowed' ELSE 'loaded' END AS status
FROM catalog_sources s LEFT JOIN counts c ON s.path = c.path JOIN last_pos m ON s.catalog_name = m.catalog_name
