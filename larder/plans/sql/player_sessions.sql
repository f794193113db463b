-- Play sessions: an account's actions with breaks of at most 30 minutes.
WITH log AS (SELECT DISTINCT ON (account_id, seq) account_id, ts, cost FROM player_log),
cuts AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY account_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS cut
    FROM log
),
parts AS (SELECT *, sum(cut) OVER (PARTITION BY account_id ORDER BY ts) AS session_no FROM cuts)
SELECT account_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS actions, CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost
FROM parts GROUP BY account_id, session_no
