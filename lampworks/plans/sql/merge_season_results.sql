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
    FROM conformed GROUP BY item_type, item_id, player_id),
season AS (
    SELECT item_type, item_id, player_id, max(clear) AS result FROM season_records GROUP BY item_type, item_id, player_id),
merged AS (
    SELECT s.item_type, s.item_id, s.player_id, b.clear AS clear_before, s.result, b.player_id IS NULL AS is_new
    FROM season s LEFT JOIN best b
      ON s.item_type = b.item_type AND s.item_id = b.item_id AND s.player_id = b.player_id)
SELECT item_type, item_id, player_id, clear_before,
       CASE WHEN clear_before IS NULL OR result > clear_before THEN result ELSE clear_before END AS clear_after,
       CASE WHEN is_new THEN 'new'
            WHEN result IS NOT NULL AND (clear_before IS NULL OR result > clear_before) THEN 'improved'
            ELSE 'unchanged' END AS change
FROM merged
