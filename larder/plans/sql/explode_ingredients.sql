-- One typed row per comma-separated piece of every stored recipe.
WITH split_book AS (
    SELECT recipe_seq, string_split(ingredients, ',') AS parts FROM recipe_book
),
pieces AS (
    SELECT recipe_seq, CAST(i AS INTEGER) AS pos, parts[i + 1] AS piece
    FROM split_book, range(len(parts)) AS r(i)
),
tokens AS (
    SELECT recipe_seq, pos, string_split(piece, ' ') AS t FROM pieces
),
checked AS (
    SELECT recipe_seq, pos, t,
           len(t) >= 2 AND regexp_matches(t[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS valid
    FROM tokens
)
SELECT recipe_seq,
       pos,
       CASE WHEN valid THEN CAST(t[1] AS DOUBLE) END AS amount,
       CASE WHEN valid THEN t[2] END AS measure,
       CASE WHEN valid THEN array_to_string(list_slice(t, 3, len(t)), ' ') END AS ingredient,
       valid
FROM checked
