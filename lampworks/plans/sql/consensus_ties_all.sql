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
keys AS (
    SELECT DISTINCT item_type, item_id FROM conformed WHERE item_type IS NOT NULL AND item_id IS NOT NULL),
t AS (
    SELECT item_type, item_id, num_notes, count(*) AS n FROM conformed
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL AND num_notes IS NOT NULL
    GROUP BY item_type, item_id, num_notes),
w AS (SELECT *, max(n) OVER (PARTITION BY item_type, item_id) AS mx FROM t),
agg AS (
    SELECT item_type, item_id, list_sort(list(num_notes)) AS winners, max(mx) AS votes
    FROM w WHERE n = mx GROUP BY item_type, item_id)
SELECT k.item_type, k.item_id, coalesce(a.winners, []::BIGINT[]) AS winners, CAST(coalesce(a.votes, 0) AS BIGINT) AS votes
FROM keys k LEFT JOIN agg a ON k.item_type = a.item_type AND k.item_id = a.item_id
