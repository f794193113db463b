-- Add requests with their raw and cleaned names (copies kept).
WITH cmds AS (
    SELECT plan_id, seq, entry,
           CASE WHEN position(' ' IN entry) > 0 THEN substr(entry, position(' ' IN entry) + 1) ELSE '' END AS raw,
           split_part(entry, ' ', 1) AS verb_raw
    FROM plan_commands
),
cleaned AS (
    SELECT plan_id, seq, raw,
           regexp_replace(translate(verb_raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'),
                          '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS verb,
           regexp_replace(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'),
                          '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clean
    FROM cmds
)
SELECT plan_id, seq, raw, clean FROM cleaned WHERE verb = 'add'
