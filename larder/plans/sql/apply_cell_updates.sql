-- Logged till and untill actions applied to every cell one at a time.
WITH RECURSIVE lines AS (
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
ops AS (
    SELECT u.grid_id, u."row", u.col, u.action AS op,
           row_number() OVER (PARTITION BY u.grid_id, u."row", u.col ORDER BY u.ts, u.account_id, u.seq) AS k
    FROM (SELECT DISTINCT ON (account_id, seq) * FROM player_log) u
    JOIN cells c ON c.grid_id = u.grid_id AND c."row" = u."row" AND c.col = u.col
    WHERE u.action IN ('till', 'untill')
),
occupied AS (SELECT DISTINCT grid_id, "row", col FROM plantings),
walk(grid_id, "row", col, k, tile, changes) AS (
    SELECT grid_id, "row", col, 0, tile, 0 FROM cells
    UNION ALL
    SELECT w.grid_id, w."row", w.col, o.k,
           CASE WHEN o.op = 'till' AND w.tile = 'U' THEN 'S'
                WHEN o.op = 'untill' AND w.tile = 'S' AND NOT EXISTS (
                    SELECT 1 FROM occupied x WHERE x.grid_id = w.grid_id AND x."row" = w."row" AND x.col = w.col) THEN 'U'
                ELSE w.tile END,
           w.changes + CASE WHEN (o.op = 'till' AND w.tile = 'U') OR (o.op = 'untill' AND w.tile = 'S' AND NOT EXISTS (
                    SELECT 1 FROM occupied x WHERE x.grid_id = w.grid_id AND x."row" = w."row" AND x.col = w.col)) THEN 1 ELSE 0 END
    FROM walk w JOIN ops o ON o.grid_id = w.grid_id AND o."row" = w."row" AND o.col = w.col AND o.k = w.k + 1
),
updated AS (
    SELECT grid_id, "row", col, arg_max(tile, k) AS tile, CAST(arg_max(changes, k) AS BIGINT) AS changes
    FROM walk GROUP BY grid_id, "row", col
)
SELECT grid_id, "row", col, tile, changes FROM updated
