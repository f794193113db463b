-- Closing stock per account and item, zero quantities left out.
WITH RECURSIVE log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log),
opening AS (
    SELECT account_id, s.item AS item, sum(s.qty) AS qty
    FROM (SELECT account_id, unnest(stock) AS s FROM accounts)
    GROUP BY ALL
),
changes AS (
    SELECT account_id, item, seq, delta, row_number() OVER (PARTITION BY account_id, item ORDER BY seq) AS k
    FROM log WHERE item IS NOT NULL AND delta IS NOT NULL
),
walk(account_id, item, k, seq, delta, balance) AS (
    SELECT c.account_id, c.item, c.k, c.seq, c.delta, greatest(0, coalesce(o.qty, 0) + c.delta)
    FROM changes c LEFT JOIN opening o ON o.account_id = c.account_id AND o.item = c.item
    WHERE c.k = 1
    UNION ALL
    SELECT c.account_id, c.item, c.k, c.seq, c.delta, greatest(0, w.balance + c.delta)
    FROM walk w JOIN changes c ON c.account_id = w.account_id AND c.item = w.item AND c.k = w.k + 1
),
last AS (
    SELECT account_id, item, arg_max(balance, seq) AS qty FROM walk GROUP BY account_id, item
),
closing AS (
    SELECT account_id, item, CAST(coalesce(l.qty, o.qty) AS BIGINT) AS qty
    FROM last l FULL OUTER JOIN opening o USING (account_id, item)
    WHERE account_id IN (SELECT account_id FROM accounts)
)
SELECT account_id, item, qty FROM closing WHERE qty > 0
