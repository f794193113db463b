-- Console commands per UTC day and verb, with day and overall subtotals.
WITH cmds AS (
    SELECT DISTINCT ON (plan_id, seq) plan_id, seq, ts, entry FROM plan_commands
),
verbs AS (
    SELECT plan_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           CASE WHEN entry IN ('ls -a', 'ls -s') THEN entry
                WHEN v = 'rm' AND split_part(entry, ' ', 2) = '-i' AND length(entry) - length(replace(entry, ' ', '')) >= 1 THEN 'rm -i'
                ELSE v END AS verb
    FROM (SELECT *, regexp_replace(translate(split_part(entry, ' ', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v FROM cmds)
)
SELECT day, verb, CAST(count(*) AS BIGINT) AS commands, CAST(count(DISTINCT plan_id) AS BIGINT) AS plans
FROM verbs
GROUP BY ROLLUP (day, verb)
