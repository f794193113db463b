-- Plans of every matched add less rm NAME removals taken as a bag:
-- n removals of a name delete its n earliest entries.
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
removals AS (
    SELECT plan_id, raw AS name, count(*) AS n
    FROM split_cmds
    WHERE verb = 'rm' AND raw <> '' AND NOT starts_with(raw, '-i')
    GROUP BY plan_id, raw
),
plan AS (
    SELECT r.plan_id, r.seq AS entry_seq, r.recipe_seq, r.clean AS name,
           row_number() OVER (PARTITION BY r.plan_id, r.clean ORDER BY r.seq) AS nth
    FROM resolved r WHERE r.matched
)
SELECT p.plan_id, p.entry_seq, p.recipe_seq, p.name
FROM plan p LEFT JOIN removals m ON m.plan_id = p.plan_id AND m.name = p.name
WHERE p.nth > coalesce(m.n, 0)
