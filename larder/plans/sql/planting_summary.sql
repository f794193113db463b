-- Plantings per farm and exact kind, flagging kinds without growth rules.
SELECT grid_id, kind,
       CAST(count(*) AS BIGINT) AS plantings,
       min(start_day) AS first_day,
       max(start_day) AS last_day,
       kind IN (SELECT kind FROM crop_kinds) AS known
FROM plantings
GROUP BY grid_id, kind
