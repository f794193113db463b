-- Whether and when each account's hp first reaches zero.
WITH RECURSIVE log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log),
hits AS (
    SELECT l.account_id, l.seq, l.ts, l.damage, greatest(coalesce(l.damage, 0), 0) AS d,
           row_number() OVER (PARTITION BY l.account_id ORDER BY l.seq) AS k
    FROM log l JOIN accounts a USING (account_id)
    WHERE l.action = 'hit'
),
walk(account_id, k, seq, ts, damage, block, hp, uncovered) AS (
    SELECT h.account_id, h.k, h.seq, h.ts, h.damage,
           a.block - CASE WHEN a.hp > 0 THEN least(a.block, h.d) ELSE 0 END,
           a.hp - CASE WHEN a.hp > 0 THEN least(a.hp, h.d - least(a.block, h.d)) ELSE 0 END,
           h.d - CASE WHEN a.hp > 0 THEN least(a.block, h.d) + least(a.hp, h.d - least(a.block, h.d)) ELSE 0 END
    FROM hits h JOIN accounts a USING (account_id)
    WHERE h.k = 1
    UNION ALL
    SELECT h.account_id, h.k, h.seq, h.ts, h.damage,
           w.block - CASE WHEN w.hp > 0 THEN least(w.block, h.d) ELSE 0 END,
           w.hp - CASE WHEN w.hp > 0 THEN least(w.hp, h.d - least(w.block, h.d)) ELSE 0 END,
           h.d - CASE WHEN w.hp > 0 THEN least(w.block, h.d) + least(w.hp, h.d - least(w.block, h.d)) ELSE 0 END
    FROM walk w JOIN hits h ON h.account_id = w.account_id AND h.k = w.k + 1
),
firsts AS (
    SELECT w.account_id, min(w.seq) AS defeat_seq
    FROM walk w JOIN accounts a USING (account_id)
    WHERE w.hp = 0 AND a.hp > 0
    GROUP BY w.account_id
),
totals AS (
    SELECT account_id, sum(greatest(coalesce(damage, 0), 0)) AS total_damage, sum(uncovered) AS uncovered
    FROM walk GROUP BY account_id
)
SELECT a.account_id,
       a.hp = 0 OR f.defeat_seq IS NOT NULL AS defeated,
       f.defeat_seq,
       (SELECT w.ts FROM walk w WHERE w.account_id = a.account_id AND w.seq = f.defeat_seq) AS defeat_ts,
       CAST(coalesce(t.total_damage, 0) AS BIGINT) AS total_damage,
       CAST(coalesce(t.uncovered, 0) AS BIGINT) AS uncovered
FROM accounts a
LEFT JOIN firsts f USING (account_id)
LEFT JOIN totals t USING (account_id)
