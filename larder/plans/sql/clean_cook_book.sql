-- Recipes with a cleaned name and their ingredients that parse, equal ones merged.
WITH pieces AS (
    SELECT recipe_seq, i AS pos,
           regexp_replace(regexp_replace(string_split(ingredients, ',')[i], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS piece
    FROM recipe_book, range(1, len(string_split(ingredients, ',')) + 1) AS r(i)
),
kept AS (
    SELECT recipe_seq, string_agg(piece, ',' ORDER BY pos) AS ingredients
    FROM pieces
    WHERE position(' ' IN piece) > 0 AND regexp_matches(split_part(piece, ' ', 1), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    GROUP BY recipe_seq
),
named AS (
    SELECT recipe_seq, regexp_replace(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name
    FROM recipe_book
)
SELECT min(recipe_seq) AS recipe_seq, name, ingredients, count(*) AS merged
FROM named JOIN kept USING (recipe_seq)
WHERE name <> '' GROUP BY name, ingredients
