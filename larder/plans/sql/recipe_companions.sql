-- For each planned recipe, the five others that share the most plans with it.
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
planned AS (
    SELECT DISTINCT plan_id, recipe_seq FROM resolved WHERE matched
),
pairs AS (
    SELECT a.recipe_seq, b.recipe_seq AS companion_seq, count(*) AS plans_together
    FROM planned a JOIN planned b ON a.plan_id = b.plan_id AND a.recipe_seq <> b.recipe_seq
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recipe_seq ORDER BY plans_together DESC, companion_seq) AS rank FROM pairs
)
SELECT r.recipe_seq, CAST(r.rank AS INTEGER) AS rank, r.companion_seq, b.name AS companion, r.plans_together,
       r.plans_together / (SELECT count(*) FROM planned p WHERE p.recipe_seq = r.recipe_seq) AS share
FROM ranked r JOIN recipe_book b ON b.recipe_seq = r.companion_seq
WHERE r.rank <= 5
