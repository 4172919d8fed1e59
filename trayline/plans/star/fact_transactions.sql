-- uses: clean_lines
SELECT row_number() OVER (ORDER BY check_id) AS transaction_id,
       check_id,
       first(sold_at ORDER BY sold_at IS NULL, line_item_id) AS sold_at,
       coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) AS num_items,
       first(cost_center ORDER BY line_item_id) AS transaction_cost_center,
       first(item_group ORDER BY group_lines DESC, item_group) AS top_group,
       first(has_beverage ORDER BY line_item_id) AS has_beverage,
       first(day_part ORDER BY day_part IS NULL, line_item_id) AS day_part
FROM (SELECT *, count(*) OVER (PARTITION BY check_id, item_group) AS group_lines FROM clean_lines)
GROUP BY check_id
