-- Tile counts per farm and where its plantings stand.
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
SELECT g.grid_id,
       CAST(count(*) AS BIGINT) AS cells,
       CAST(count(CASE WHEN tile = 'G' THEN 1 END) AS BIGINT) AS grass,
       CAST(count(CASE WHEN tile = 'S' THEN 1 END) AS BIGINT) AS soil,
       CAST(count(CASE WHEN tile = 'U' THEN 1 END) AS BIGINT) AS untilled,
       CAST(count(CASE WHEN tile NOT IN ('G', 'S', 'U') THEN 1 END) AS BIGINT) AS other,
       CAST((SELECT count(*) FROM plantings p JOIN cells c2 ON p.grid_id = c2.grid_id AND p.row = c2.row AND p.col = c2.col WHERE p.grid_id = g.grid_id) AS BIGINT) AS planted,
       CAST((SELECT count(*) FROM plantings p JOIN cells c2 ON p.grid_id = c2.grid_id AND p.row = c2.row AND p.col = c2.col WHERE p.grid_id = g.grid_id AND c2.tile = 'S') AS BIGINT) AS planted_soil,
       CAST((SELECT count(*) FROM plantings p WHERE p.grid_id = g.grid_id AND NOT EXISTS (SELECT 1 FROM cells c3 WHERE c3.grid_id = p.grid_id AND c3.row = p.row AND c3.col = p.col)) AS BIGINT) AS off_map
FROM cells g
GROUP BY g.grid_id
