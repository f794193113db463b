-- Units becoming ready on days 85 to 91 with harvests up to day 84.
WITH bands AS (
    SELECT kind, ready_stage, product, qty, regrow_days, b.from_age, b.to_age, b.stage
    FROM (SELECT *, unnest(bands) AS b FROM crop_kinds)
),
last_harvest AS (
    SELECT occupant_id, max(day) AS last_harvest_day FROM player_log
    WHERE action = 'harvest' AND occupant_id IS NOT NULL AND day <= 84
    GROUP BY occupant_id
),
days AS (SELECT CAST(range AS BIGINT) AS d FROM range(85, 92)),
staged AS (
    SELECT p.occupant_id, p.grid_id, d.d AS day, b.stage AS band_stage, h.last_harvest_day,
           b.ready_stage, b.product, b.qty, b.regrow_days
    FROM plantings p CROSS JOIN days d
    JOIN bands b ON b.kind = p.kind AND d.d - p.start_day BETWEEN b.from_age AND b.to_age
    LEFT JOIN last_harvest h USING (occupant_id)
    WHERE d.d - p.start_day >= 0 AND (b.regrow_days IS NOT NULL OR h.last_harvest_day IS NULL)
),
final AS (
    SELECT *, CASE WHEN regrow_days IS NOT NULL AND last_harvest_day IS NOT NULL AND band_stage >= ready_stage
                        AND day - last_harvest_day < regrow_days THEN ready_stage - 1 ELSE band_stage END AS stage
    FROM staged
)
SELECT grid_id, day, product, CAST(count(*) AS BIGINT) AS ready, CAST(sum(qty) AS BIGINT) AS units
FROM final WHERE stage = ready_stage
GROUP BY grid_id, day, product
