-- Of the accounts first active in each week, how many are active in each later week.
WITH active AS (
    SELECT DISTINCT account_id, CAST(floor((day + 6) / 7) AS BIGINT) AS week FROM player_log
), firsts AS (
    SELECT account_id, min(week) AS cohort FROM active GROUP BY account_id
), sizes AS (
    SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort
)
SELECT f.cohort, a.week - f.cohort AS weeks_later, count(*) AS active, any_value(s.size) AS size,
       count(*) / any_value(s.size) AS share
FROM active a JOIN firsts f USING (account_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY ALL
