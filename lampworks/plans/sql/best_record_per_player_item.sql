WITH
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
best AS (
    SELECT item_type, item_id, player_id, max(clear) AS clear, max(2 * pg + gr) AS ex_score,
           min(minbp) AS minbp
    FROM conformed GROUP BY item_type, item_id, player_id)
SELECT * FROM best
