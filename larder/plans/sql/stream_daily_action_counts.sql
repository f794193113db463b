-- Actions per UTC day window and action over the whole log, copies once.
WITH log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log)
SELECT date_trunc('day', timezone('UTC', ts)) AS window_start,
       action,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(sum(cost) AS BIGINT) AS cost
FROM log
GROUP BY ALL
