SELECT 'hash' AS route,
       (SELECT CAST(count(*) AS BIGINT) FROM ranking_rows) AS total_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ranking_rows)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ranking_rows) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ranking_rows)) AS exact_repeats,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT item_type, item_id, player_id FROM ranking_rows
            GROUP BY ALL HAVING count(*) > 1)) AS multi_player_items,
       (SELECT CAST(count(*) AS BIGINT) FROM (
            SELECT item_type, item_id FROM ranking_rows
            GROUP BY item_type, item_id
            HAVING count(DISTINCT regexp_extract(file_name, '^(.*)/[^/]*/[^/]*/[^/]*$', 1)) >= 2)) AS recollected_items
UNION ALL
SELECT 'detail' AS route,
       (SELECT CAST(count(*) AS BIGINT) FROM ranking_detail_rows) AS total_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ranking_detail_rows)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ranking_detail_rows) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ranking_detail_rows)) AS exact_repeats,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT item_type, item_id, player_id FROM ranking_detail_rows
            GROUP BY ALL HAVING count(*) > 1)) AS multi_player_items,
       (SELECT CAST(count(*) AS BIGINT) FROM (
            SELECT item_type, item_id FROM ranking_detail_rows
            GROUP BY item_type, item_id
            HAVING count(DISTINCT regexp_extract(file_name, '^(.*)/[^/]*/[^/]*/[^/]*$', 1)) >= 2)) AS recollected_items
