-- uses: basket_members
SELECT transaction_cost_center AS cost_center, day_part,
       row_number() OVER (PARTITION BY transaction_cost_center, day_part
                          ORDER BY count(*) DESC, min(a.transaction_id), a.item_name, b.item_name)::INT
           AS pair_rank,
       a.item_name AS item_a, b.item_name AS item_b, count(*) AS frequency,
       sum(a.revenue + b.revenue)::DECIMAL(28, 2) AS total_revenue
FROM basket_members a
JOIN basket_members b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
JOIN booked_checks c ON a.transaction_id = c.transaction_id
GROUP BY transaction_cost_center, day_part, a.item_name, b.item_name
QUALIFY pair_rank <= 10
