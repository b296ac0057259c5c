WITH
conformed AS (
    SELECT item_type, item_id, player_id, player_name, clear, pg, gr, minbp, num_notes, landed_at
    FROM ranking_rows
    UNION ALL
    SELECT item_type, item_id, player_id, player_name,
           CAST(least(greatest(coalesce(list_position(
               ['NO PLAY', 'FAILED', 'EASY', 'CLEAR', 'HARD', 'FULL COMBO', 'PERFECT', 'MAX'],
               clear_label) - 1, -1), 1), 5) AS INTEGER) AS clear,
           pg, gr, minbp, CAST(floor(max_score / 2) AS BIGINT) AS num_notes, landed_at
    FROM ranking_detail_rows),
per_name AS (
    SELECT player_id, player_name, count(*) AS n, min(landed_at) AS first_landed FROM conformed
    WHERE player_name IS NOT NULL GROUP BY player_id, player_name),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS names,
           row_number() OVER (PARTITION BY player_id ORDER BY n DESC, player_name) AS rn FROM per_name)
SELECT player_id, player_name, CAST(n AS BIGINT) AS rows, first_landed, rn = 1 AS is_current
FROM ranked WHERE names >= 2
