-- Accounts by week of first activity that reach each farming step in turn.
WITH log AS (
    SELECT DISTINCT account_id, seq, day, action FROM player_log
),
cohorts AS (
    SELECT account_id, CAST(floor((min(day) + 6) / 7) AS BIGINT) AS cohort FROM log GROUP BY account_id
),
s1 AS (SELECT account_id, min(seq) AS seq FROM log WHERE action = 'till' GROUP BY account_id),
s2 AS (SELECT l.account_id, min(l.seq) AS seq FROM log l JOIN s1 USING (account_id) WHERE action = 'plant' AND l.seq > s1.seq GROUP BY l.account_id),
s3 AS (SELECT l.account_id, min(l.seq) AS seq FROM log l JOIN s2 USING (account_id) WHERE action = 'harvest' AND l.seq > s2.seq GROUP BY l.account_id),
s4 AS (SELECT l.account_id, min(l.seq) AS seq FROM log l JOIN s3 USING (account_id) WHERE action = 'sell' AND l.seq > s3.seq GROUP BY l.account_id),
steps AS (
    SELECT 1 AS step, account_id FROM s1 UNION ALL SELECT 2, account_id FROM s2
    UNION ALL SELECT 3, account_id FROM s3 UNION ALL SELECT 4, account_id FROM s4
),
grid AS (
    SELECT cohort, step, count(*) AS size FROM cohorts, (SELECT unnest([1, 2, 3, 4]) AS step) GROUP BY ALL
)
SELECT g.cohort, CAST(g.step AS INTEGER) AS step, count(s.account_id) AS reached, g.size, count(s.account_id) / g.size AS share
FROM grid g JOIN cohorts c USING (cohort) LEFT JOIN steps s ON s.account_id = c.account_id AND s.step = g.step
GROUP BY g.cohort, g.step, g.size
