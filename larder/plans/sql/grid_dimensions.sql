-- Height, first-row width and raggedness per farm.
WITH lines AS (
    SELECT grid_id, CAST(i AS INTEGER) AS row,
           regexp_replace(regexp_replace(parts[i + 1], '\r$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line
    FROM (SELECT grid_id, string_split(regexp_replace(content, '\n$', ''), chr(10)) AS parts FROM farm_maps),
         range(len(parts)) AS r(i)
),
cells AS (
    SELECT grid_id, row, CAST(j AS INTEGER) AS col, substr(line, j + 1, 1) AS tile
    FROM lines, range(length(line)) AS r2(j)
    WHERE length(line) > 0
),
per_row AS (SELECT grid_id, row, count(*) AS n FROM cells GROUP BY grid_id, row),
w AS (SELECT grid_id, coalesce(max(CASE WHEN row = 0 THEN n END), 0) AS width, max(row) + 1 AS height FROM per_row GROUP BY grid_id)
SELECT w.grid_id, CAST(w.height AS INTEGER) AS height, CAST(w.width AS INTEGER) AS width,
       EXISTS (SELECT 1 FROM per_row p WHERE p.grid_id = w.grid_id AND p.n <> w.width) AS ragged
FROM w
