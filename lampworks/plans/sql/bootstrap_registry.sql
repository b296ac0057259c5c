WITH
chosen AS (SELECT entry_pos, url FROM source_index WHERE contains(url, '//diff.example.org')),
rows_ AS (
    SELECT c.entry_pos, w.listing_pos, 'bms' AS item_type, w.bmsid AS item_id, w.md5 AS item_hash
    FROM wide_listings w JOIN chosen c ON w.source_url = c.url
    WHERE w.bmsid IS NOT NULL AND w.bmsid NOT IN ('', '0') AND w.md5 IS NOT NULL AND w.md5 NOT IN ('', '0')),
ranked AS (
    SELECT item_hash, item_type, item_id,
           row_number() OVER (PARTITION BY item_hash ORDER BY entry_pos DESC, listing_pos DESC) AS rn_last,
           min((entry_pos, listing_pos)) OVER (PARTITION BY item_hash) AS first_row
    FROM rows_)
SELECT item_hash, item_type, item_id, CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS position
FROM ranked WHERE rn_last = 1
