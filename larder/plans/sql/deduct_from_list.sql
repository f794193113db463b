-- Lists less every plan's summed non-negative ingredient removals.
WITH RECURSIVE split_book AS (
    SELECT recipe_seq, string_split(ingredients, ',') AS parts FROM recipe_book
),
pieces AS (
    SELECT recipe_seq, CAST(i AS INTEGER) AS pos, string_split(parts[i + 1], ' ') AS t
    FROM split_book, range(len(parts)) AS r(i)
),
items AS (
    SELECT recipe_seq, pos,
           len(t) >= 2 AND regexp_matches(t[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS valid,
           CASE WHEN len(t) >= 2 AND regexp_matches(t[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t[1] AS DOUBLE) END AS amount,
           t[2] AS measure,
           array_to_string(list_slice(t, 3, len(t)), ' ') AS ingredient
    FROM pieces
),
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
)
, totals AS (
    SELECT p.plan_id, i.ingredient, sum(i.amount) AS amount,
           arg_min(i.measure, (p.entry_seq, i.pos)) AS measure
    FROM plan p JOIN items i ON i.recipe_seq = p.recipe_seq AND i.valid
    GROUP BY p.plan_id, i.ingredient
),
skipped AS (
    SELECT p.plan_id, count(*) AS skipped_pieces
    FROM plan p JOIN items i ON i.recipe_seq = p.recipe_seq AND NOT i.valid
    GROUP BY p.plan_id
), rm_i AS (
    SELECT plan_id, seq, t,
           array_to_string(list_slice(t, 3, len(t) - 1), ' ') AS ingredient,
           t[len(t)] AS amt
    FROM (SELECT plan_id, seq, verb, string_split(entry, ' ') AS t FROM parsed)
    WHERE verb = 'rm' AND len(t) >= 3 AND t[2] = '-i'
      AND regexp_matches(t[len(t)], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
ded AS (SELECT plan_id, ingredient, sum(CAST(amt AS DOUBLE)) AS d FROM rm_i WHERE CAST(amt AS DOUBLE) >= 0 GROUP BY ALL)
SELECT t.plan_id, t.ingredient, t.amount - coalesce(d.d, 0) AS amount, t.measure
FROM totals t LEFT JOIN ded d USING (plan_id, ingredient)
WHERE d.d IS NULL OR t.amount - d.d >= 0
