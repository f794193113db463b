-- Every price-list item for every account with its opening quantity.
WITH opening AS (
    SELECT account_id, s.item AS item, sum(s.qty) AS qty
    FROM (SELECT account_id, unnest(stock) AS s FROM accounts)
    GROUP BY ALL
)
SELECT a.account_id, p.item, p.item_order,
       CAST(coalesce(o.qty, 0) AS BIGINT) AS qty,
       p.buy_price, p.sell_price,
       coalesce(o.qty, 0) <= 0 AS out_of_stock
FROM accounts a CROSS JOIN price_list p
LEFT JOIN opening o ON o.account_id = a.account_id AND o.item = p.item
