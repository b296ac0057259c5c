WITH
conformed AS (
    SELECT item_type, item_id, player_id, player_name, clear, pg, gr, minbp, num_notes, file_name, landed_at
    FROM ranking_rows
    UNION ALL
    SELECT item_type, item_id, player_id, player_name,
           CAST(least(greatest(coalesce(list_position(
               ['NO PLAY', 'FAILED', 'EASY', 'CLEAR', 'HARD', 'FULL COMBO', 'PERFECT', 'MAX'],
               clear_label) - 1, -1), 1), 5) AS INTEGER) AS clear,
           pg, gr, minbp, CAST(floor(max_score / 2) AS BIGINT) AS num_notes, file_name, landed_at
    FROM ranking_detail_rows)
SELECT file_name, item_type, item_id, player_id, player_name, clear, pg, gr, minbp, num_notes, landed_at FROM conformed
