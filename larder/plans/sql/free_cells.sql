-- Tilled cells without a planting.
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
)
SELECT c.grid_id, c.row, c.col FROM cells c
WHERE c.tile = 'S'
  AND NOT EXISTS (SELECT 1 FROM plantings p WHERE p.grid_id = c.grid_id AND p.row = c.row AND p.col = c.col)
