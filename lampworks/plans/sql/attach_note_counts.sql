WITH
last_line AS (
    SELECT catalog_name, max(source_pos) AS source_pos FROM catalog_sources GROUP BY catalog_name),
loaded AS (
    SELECT s.path, s.catalog_name, s.source_pos
    FROM catalog_sources s JOIN last_line m ON s.catalog_name = m.catalog_name AND s.source_pos = m.source_pos
    WHERE s.path IS NOT NULL),
kept AS (
    SELECT d.source_pos, l.listing_pos, d.catalog_name,
           CASE WHEN l.item_type IN ('bms', 'course') THEN l.item_type END AS item_type,
           NULLIF(l.item_id, '') AS item_id, NULLIF(l.item_hash, '') AS item_hash, l.level, l.title
    FROM catalog_listings l JOIN loaded d ON l.path = d.path),
reg_ranked AS (
    SELECT item_hash, item_type, item_id,
           row_number() OVER (PARTITION BY item_hash ORDER BY seq DESC) AS rn_last,
           min(seq) OVER (PARTITION BY item_hash) AS first_seq
    FROM hash_registry),
reg AS (SELECT item_hash, item_type, item_id, first_seq FROM reg_ranked WHERE rn_last = 1),
resolved AS (
    SELECT k.source_pos, k.listing_pos, k.catalog_name,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_type ELSE k.item_type END AS item_type,
           CASE WHEN r.item_hash IS NOT NULL THEN r.item_id ELSE k.item_id END AS item_id,
           k.item_hash, k.level, k.title
    FROM kept k LEFT JOIN reg r ON k.item_hash = r.item_hash),
inverse AS (
    SELECT item_type, item_id, item_hash FROM (
        SELECT item_type, item_id, item_hash,
               row_number() OVER (PARTITION BY item_type, item_id ORDER BY first_seq DESC) AS rn
        FROM reg) WHERE rn = 1),
full_resolved AS (
    SELECT r.source_pos, r.listing_pos, r.catalog_name, r.item_type, r.item_id,
           coalesce(i.item_hash, r.item_hash) AS item_hash, r.level, r.title
    FROM resolved r LEFT JOIN inverse i ON r.item_type = i.item_type AND r.item_id = i.item_id),
items AS (
    SELECT item_type, item_id, item_hash, title FROM (
        SELECT *, row_number() OVER (PARTITION BY item_type, item_id
                                     ORDER BY (item_hash IS NULL), source_pos, listing_pos) AS rn
        FROM full_resolved WHERE item_type IS NOT NULL AND item_id IS NOT NULL) WHERE rn = 1),
conformed AS (
    SELECT item_type, item_id, player_id, player_name, clear, pg, gr, minbp, num_notes
    FROM ranking_rows
    UNION ALL
    SELECT item_type, item_id, player_id, player_name,
           CAST(least(greatest(coalesce(list_position(
               ['NO PLAY', 'FAILED', 'EASY', 'CLEAR', 'HARD', 'FULL COMBO', 'PERFECT', 'MAX'],
               clear_label) - 1, -1), 1), 5) AS INTEGER) AS clear,
           pg, gr, minbp, CAST(floor(max_score / 2) AS BIGINT) AS num_notes
    FROM ranking_detail_rows),
note_tally AS (
    SELECT item_type, item_id, num_notes, count(*) AS n FROM conformed
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL GROUP BY item_type, item_id, num_notes),
voted AS (
    SELECT item_type, item_id, num_notes FROM (
        SELECT *, row_number() OVER (PARTITION BY item_type, item_id
                                     ORDER BY (num_notes IS NULL), n DESC, num_notes) AS rn
        FROM note_tally) WHERE rn = 1)
SELECT i.item_type, i.item_id, i.item_hash, i.title, v.num_notes
FROM items i LEFT JOIN voted v ON i.item_type = v.item_type AND i.item_id = v.item_id
