-- Per section: known monsters, their value, unknown and bad records.
WITH lines AS (
    SELECT file, i AS line_no, regexp_replace(parts[i + 1], '\r$', '') AS line
    FROM (SELECT file, string_split(content, chr(10)) AS parts FROM deck_files), range(len(parts)) AS r(i)
),
marked AS (
    SELECT *, starts_with(line, 'Encounter') AS is_header,
           sum(CASE WHEN starts_with(line, 'Encounter') THEN 1 ELSE 0 END)
               OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h,
           regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS trimmed
    FROM lines
),
sectioned AS (
    SELECT *, CASE WHEN h > 0 THEN CAST(h - 1 AS INTEGER) END AS section FROM marked
),
recs AS (
    SELECT file, section, line_no, string_split(trimmed, ' ') AS t
    FROM sectioned WHERE NOT is_header AND trimmed <> ''
),
typed AS (
    SELECT file, section,
           CAST(row_number() OVER (PARTITION BY file, section ORDER BY line_no) - 1 AS INTEGER) AS pos,
           t,
           section IS NOT NULL AND len(t) = 2 AND regexp_matches(t[2], '^[+-]?[0-9]+$')
               AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL AS good
    FROM recs
),
records AS (
    SELECT file, section, pos,
           CASE WHEN good THEN t[1] END AS kind,
           CASE WHEN good THEN TRY_CAST(t[2] AS BIGINT) END AS value,
           CASE WHEN good THEN 'ok' ELSE 'error' END AS status
    FROM typed
    UNION ALL
    SELECT file, section, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), 'empty'
    FROM sectioned
    WHERE section IS NOT NULL
    GROUP BY file, section
    HAVING sum(CASE WHEN NOT is_header AND trimmed <> '' THEN 1 ELSE 0 END) = 0
)
SELECT file, section,
       CAST(count(CASE WHEN status = 'ok' AND kind IN ('Mite', 'Ooze', 'Warden', 'Husk', 'Wisp') THEN 1 END) AS BIGINT) AS monsters,
       CAST(coalesce(sum(CASE WHEN status = 'ok' AND kind IN ('Mite', 'Ooze', 'Warden', 'Husk', 'Wisp') THEN value END), 0) AS BIGINT) AS total_value,
       CAST(count(CASE WHEN status = 'ok' AND kind NOT IN ('Mite', 'Ooze', 'Warden', 'Husk', 'Wisp') THEN 1 END) AS BIGINT) AS unknown,
       CAST(count(CASE WHEN status = 'error' THEN 1 END) AS BIGINT) AS errors
FROM records
WHERE section IS NOT NULL
GROUP BY file, section
