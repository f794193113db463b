-- For each name that adds asked for but the book lacks, up to three similar names.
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
asked AS (
    SELECT DISTINCT clean, list_distinct(list_filter(regexp_split_to_array(clean, '\s+'), lambda w: w <> '')) AS wanted
    FROM resolved WHERE NOT matched
),
names AS (
    SELECT name, recipe_seq, list_distinct(list_filter(regexp_split_to_array(name, '\s+'), lambda w: w <> '')) AS words
    FROM firsts WHERE name = regexp_replace(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
),
pairs AS (
    SELECT clean, recipe_seq, name, len(list_intersect(wanted, words)) AS shared, len(wanted) + len(words) AS total
    FROM asked, names WHERE len(wanted) > 0 AND len(words) > 0
),
ranked AS (
    SELECT *, shared / (total - shared) AS similarity,
           row_number() OVER (PARTITION BY clean ORDER BY shared / (total - shared) DESC, recipe_seq) AS rank
    FROM pairs WHERE 2 * shared >= total - shared
)
SELECT clean, CAST(rank AS INTEGER) AS rank, recipe_seq, name AS suggestion, similarity FROM ranked WHERE rank <= 3
