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
note_tally AS (
    SELECT item_type, item_id, num_notes, count(*) AS n FROM conformed
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL GROUP BY item_type, item_id, num_notes),
voted AS (
    SELECT item_type, item_id, num_notes FROM (
        SELECT *, row_number() OVER (PARTITION BY item_type, item_id
                                     ORDER BY (num_notes IS NULL), n DESC, num_notes) AS rn
        FROM note_tally) WHERE rn = 1)
SELECT item_type, item_id, num_notes FROM voted
