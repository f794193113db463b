-- Actions, accounts and cost by day and action with subtotals.
WITH log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log)
SELECT day, action,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost
FROM log
GROUP BY ROLLUP (day, action)
