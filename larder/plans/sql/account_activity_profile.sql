-- One wide row per logged account.
WITH log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log)
SELECT account_id,
       CAST(count(CASE WHEN action = 'move' THEN 1 END) AS BIGINT) AS move,
       CAST(count(CASE WHEN action = 'till' THEN 1 END) AS BIGINT) AS till,
       CAST(count(CASE WHEN action = 'untill' THEN 1 END) AS BIGINT) AS untill,
       CAST(count(CASE WHEN action = 'plant' THEN 1 END) AS BIGINT) AS plant,
       CAST(count(CASE WHEN action = 'harvest' THEN 1 END) AS BIGINT) AS harvest,
       CAST(count(CASE WHEN action = 'remove' THEN 1 END) AS BIGINT) AS remove,
       CAST(count(CASE WHEN action = 'buy' THEN 1 END) AS BIGINT) AS buy,
       CAST(count(CASE WHEN action = 'sell' THEN 1 END) AS BIGINT) AS sell,
       CAST(count(CASE WHEN action = 'hit' THEN 1 END) AS BIGINT) AS hit,
       CAST(count(CASE WHEN action = 'found' THEN 1 END) AS BIGINT) AS found,
       CAST(count(CASE WHEN action = 'spoil' THEN 1 END) AS BIGINT) AS spoil,
       CAST(count(CASE WHEN action NOT IN ('move', 'till', 'untill', 'plant', 'harvest', 'remove', 'buy', 'sell', 'hit', 'found', 'spoil') THEN 1 END) AS BIGINT) AS other,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       account_id IN (SELECT account_id FROM accounts) AS known
FROM log
GROUP BY account_id
