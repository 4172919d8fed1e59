-- uses: basket_members
SELECT item_name, cost_center, unit_profit,
       count(transaction_id) AS baskets,
       count(*) FILTER (basket_lines = 1) AS solo
FROM (
    SELECT item_name, arg_max(item_cost_center, item_id) AS cost_center,
           avg(price::DOUBLE) * avg(margin::DOUBLE) AS unit_profit
    FROM booked_items
    GROUP BY item_name
)
LEFT JOIN basket_members USING (item_name)
GROUP BY ALL
