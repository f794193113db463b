-- Plan state from the command stream fed in seq order: entries of the replayed
-- plan, the largest seq, no late commands.
WITH RECURSIVE
cmds AS (
    SELECT DISTINCT ON (c.plan_id, c.seq) c.plan_id, c.seq, c.entry
    FROM plan_commands c 
),
parsed AS (
    SELECT plan_id, seq, entry,
           CASE WHEN position(' ' IN entry) > 0 THEN substr(entry, position(' ' IN entry) + 1) ELSE '' END AS rest,
           regexp_replace(translate(split_part(entry, ' ', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS verb
    FROM cmds
),
firsts AS (SELECT name, min(recipe_seq) AS recipe_seq FROM recipe_book GROUP BY name),
adds AS (
    SELECT p.plan_id, p.seq, f.recipe_seq, f.name
    FROM parsed p
    JOIN firsts f ON f.name = regexp_replace(translate(p.rest, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    WHERE p.verb = 'add'
),
removals AS (
    SELECT plan_id, seq, rest AS name FROM parsed
    WHERE verb = 'rm' AND rest <> '' AND NOT starts_with(rest, '-i')
),
events AS (
    SELECT plan_id, name, seq, 1 AS is_add FROM adds
    UNION ALL
    SELECT plan_id, name, seq, 0 AS is_add FROM removals
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id, name ORDER BY seq) AS k FROM events
),
walk(plan_id, name, k, added, removed) AS (
    SELECT plan_id, name, k, is_add, 0 FROM ordered WHERE k = 1
    UNION ALL
    SELECT o.plan_id, o.name, o.k, w.added + o.is_add,
           w.removed + CASE WHEN o.is_add = 0 AND w.added > w.removed THEN 1 ELSE 0 END
    FROM walk w JOIN ordered o ON o.plan_id = w.plan_id AND o.name = w.name AND o.k = w.k + 1
),
gone AS (SELECT plan_id, name, arg_max(removed, k) AS removed FROM walk GROUP BY plan_id, name),
plan AS (
    SELECT a.plan_id, a.seq AS entry_seq, a.recipe_seq, a.name
    FROM (SELECT *, row_number() OVER (PARTITION BY plan_id, name ORDER BY seq) AS r FROM adds) a
    JOIN gone g ON g.plan_id = a.plan_id AND g.name = a.name
    WHERE a.r > g.removed
),
plans AS (SELECT plan_id, max(seq) AS last_seq FROM plan_commands GROUP BY plan_id)
SELECT p.plan_id,
       CAST((SELECT count(*) FROM plan e WHERE e.plan_id = p.plan_id) AS BIGINT) AS entries,
       p.last_seq,
       CAST(0 AS BIGINT) AS late_commands
FROM plans p
