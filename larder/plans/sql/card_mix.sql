-- Cards per player and name by pile.
SELECT player_id, card,
       CAST(count(CASE WHEN pile = 'deck' THEN 1 END) AS BIGINT) AS deck,
       CAST(count(CASE WHEN pile = 'hand' THEN 1 END) AS BIGINT) AS hand,
       CAST(count(CASE WHEN pile = 'discard' THEN 1 END) AS BIGINT) AS discard,
       CAST(count(CASE WHEN pile IN ('deck', 'hand', 'discard') THEN 1 END) AS BIGINT) AS total
FROM card_piles
GROUP BY player_id, card
