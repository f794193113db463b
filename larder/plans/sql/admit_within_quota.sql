-- Daily energy admission, one event at a time.
WITH RECURSIVE log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log),
ev AS (
    SELECT l.account_id, l.day, l.seq, l.cost, a.daily_quota AS q,
           row_number() OVER (PARTITION BY l.account_id, l.day ORDER BY l.seq) AS k
    FROM log l JOIN accounts a USING (account_id)
    WHERE l.cost IS NOT NULL
),
walk(account_id, day, k, seq, cost, admitted, remaining) AS (
    SELECT account_id, day, k, seq, cost, cost <= q, CASE WHEN cost <= q THEN q - cost ELSE q END
    FROM ev WHERE k = 1
    UNION ALL
    SELECT e.account_id, e.day, e.k, e.seq, e.cost, e.cost <= w.remaining,
           CASE WHEN e.cost <= w.remaining THEN w.remaining - e.cost ELSE w.remaining END
    FROM walk w JOIN ev e ON e.account_id = w.account_id AND e.day = w.day AND e.k = w.k + 1
)
SELECT account_id, day, seq, cost, admitted, CAST(remaining AS BIGINT) AS remaining FROM walk
