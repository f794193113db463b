-- The ten busiest accounts per day.
WITH log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log),
per AS (SELECT day, account_id, count(*) AS actions FROM log GROUP BY day, account_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY actions DESC, account_id ASC) AS rank,
           sum(actions) OVER (PARTITION BY day) AS total
    FROM per
)
SELECT day, CAST(rank AS INTEGER) AS rank, account_id, CAST(actions AS BIGINT) AS actions,
       CAST(actions AS DOUBLE) / total AS share
FROM ranked WHERE rank <= 10
