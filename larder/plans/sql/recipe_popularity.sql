-- Top recipes by distinct plans that added them.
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
per_recipe AS (
    SELECT recipe_seq, count(DISTINCT plan_id) AS plans, count(*) AS adds
    FROM resolved WHERE matched GROUP BY recipe_seq
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY plans DESC, adds DESC, recipe_seq ASC) AS rank FROM per_recipe
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.recipe_seq, b.name, CAST(r.plans AS BIGINT) AS plans, CAST(r.adds AS BIGINT) AS adds
FROM ranked r JOIN recipe_book b USING (recipe_seq)
WHERE r.rank <= 20
