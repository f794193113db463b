-- Shopping lists kept from streamed add commands equal the roll-up of every matched add.
WITH cmds AS (
    SELECT DISTINCT ON (plan_id, seq) plan_id, seq, entry FROM plan_commands
),
split_cmds AS (
    SELECT plan_id, seq,
           CASE WHEN position(' ' IN entry) > 0 THEN substr(entry, position(' ' IN entry) + 1) ELSE '' END AS raw,
           regexp_replace(translate(split_part(entry, ' ', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS verb
    FROM cmds
),
adds AS (
    SELECT plan_id, seq,
           regexp_replace(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clean
    FROM split_cmds WHERE verb = 'add'
),
firsts AS (
    SELECT name, min(recipe_seq) AS recipe_seq FROM recipe_book GROUP BY name
),
resolved AS (
    SELECT a.plan_id, a.seq, a.clean, f.recipe_seq, f.recipe_seq IS NOT NULL AS matched
    FROM adds a LEFT JOIN firsts f ON f.name = a.clean
),
split_book AS (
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
)
SELECT r.plan_id, i.ingredient, sum(i.amount) AS amount, arg_min(i.measure, (r.seq, i.pos)) AS measure
FROM resolved r JOIN items i ON i.recipe_seq = r.recipe_seq AND i.valid
WHERE r.matched
GROUP BY r.plan_id, i.ingredient
