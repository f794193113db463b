-- Discard cards moved to the end of the deck for players holding no hand.
WITH stats AS (
    SELECT player_id,
           max(CASE WHEN pile = 'deck' THEN pos END) AS top,
           count(CASE WHEN pile = 'hand' THEN 1 END) > 0 AS held
    FROM card_piles GROUP BY player_id
),
ranked AS (
    SELECT c.*, s.top, s.held, row_number() OVER (PARTITION BY c.player_id, c.pile ORDER BY c.pos) - 1 AS r
    FROM card_piles c JOIN stats s USING (player_id)
)
SELECT player_id, card_id,
       CASE WHEN pile = 'discard' AND NOT held THEN 'deck' ELSE pile END AS pile,
       CAST(CASE WHEN pile = 'discard' AND NOT held THEN coalesce(top + 1, 0) + r ELSE pos END AS BIGINT) AS pos,
       card
FROM ranked
