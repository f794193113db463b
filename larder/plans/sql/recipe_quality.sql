-- Per recipe: pieces, invalid pieces, repeats, mixed measures, longest piece.
WITH split_book AS (
    SELECT recipe_seq, string_split(ingredients, ',') AS parts FROM recipe_book
),
pieces AS (
    SELECT recipe_seq, CAST(i AS INTEGER) AS pos, parts[i + 1] AS piece
    FROM split_book, range(len(parts)) AS r(i)
),
tokens AS (
    SELECT recipe_seq, pos, piece, string_split(piece, ' ') AS t FROM pieces
),
checked AS (
    SELECT recipe_seq, pos, piece, t,
           len(t) >= 2 AND regexp_matches(t[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS valid
    FROM tokens
),
items AS (
    SELECT recipe_seq, pos, piece, valid,
           CASE WHEN valid THEN CAST(t[1] AS DOUBLE) END AS amount,
           CASE WHEN valid THEN t[2] END AS measure,
           CASE WHEN valid THEN array_to_string(list_slice(t, 3, len(t)), ' ') END AS ingredient
    FROM checked
),
firsts AS (
    SELECT recipe_seq, pos,
           row_number() OVER (PARTITION BY recipe_seq, ingredient ORDER BY pos) AS nth
    FROM items WHERE valid
),
mixed AS (
    SELECT recipe_seq, max(CASE WHEN n >= 2 THEN 1 ELSE 0 END) = 1 AS mixed
    FROM (SELECT recipe_seq, ingredient, count(DISTINCT measure) AS n FROM items WHERE valid GROUP BY ALL)
    GROUP BY recipe_seq
)
SELECT i.recipe_seq,
       CAST(count(*) AS INTEGER) AS pieces,
       CAST(sum(CASE WHEN NOT i.valid THEN 1 ELSE 0 END) AS INTEGER) AS invalid,
       CAST((SELECT count(*) FROM firsts f WHERE f.recipe_seq = i.recipe_seq AND f.nth > 1) AS INTEGER) AS repeated,
       coalesce(any_value(m.mixed), false) AS mixed,
       CAST(max(length(i.piece)) AS INTEGER) AS longest
FROM items i LEFT JOIN mixed m USING (recipe_seq)
GROUP BY i.recipe_seq
