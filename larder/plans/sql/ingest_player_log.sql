-- Every distinct logged action with the first failed check, if any.
WITH log AS (SELECT DISTINCT ON (account_id, seq) * FROM player_log)
SELECT account_id, seq, ts, day, action, reason IS NULL AS valid, reason
FROM (
    SELECT l.*,
           CASE WHEN l.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
                WHEN action NOT IN ('move', 'till', 'untill', 'plant', 'harvest', 'remove', 'buy', 'sell', 'hit', 'found', 'spoil') THEN 'unknown_action'
                WHEN action IN ('move', 'till', 'untill', 'plant', 'harvest', 'remove') AND cost IS NULL THEN 'missing_cost'
                WHEN action IN ('buy', 'sell', 'plant', 'harvest', 'found', 'spoil') AND item IS NULL THEN 'missing_item'
                WHEN action IN ('plant', 'harvest', 'found', 'spoil') AND delta IS NULL THEN 'missing_delta'
                WHEN action = 'hit' AND damage IS NULL THEN 'missing_damage'
                WHEN action IN ('till', 'untill', 'plant', 'harvest', 'remove') AND (grid_id IS NULL OR "row" IS NULL OR col IS NULL) THEN 'missing_cell'
           END AS reason
    FROM log l
)
