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
name_tally AS (
    SELECT player_id, player_name, count(*) AS n FROM conformed WHERE player_id IS NOT NULL
    GROUP BY player_id, player_name)
SELECT player_id, player_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY (player_name IS NULL), n DESC, player_name) AS rn
    FROM name_tally) WHERE rn = 1
