-- Each typed draft line parsed into amount, measure and ingredient.
WITH tokens AS (
    SELECT draft_id, pos, string_split(line, ' ') AS t FROM recipe_drafts
),
checked AS (
    SELECT draft_id, pos, t,
           len(t) >= 2 AND regexp_matches(t[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS valid
    FROM tokens
)
SELECT draft_id,
       pos,
       CASE WHEN valid THEN CAST(t[1] AS DOUBLE) END AS amount,
       CASE WHEN valid THEN t[2] END AS measure,
       CASE WHEN valid THEN array_to_string(list_slice(t, 3, len(t)), ' ') END AS ingredient,
       valid
FROM checked
