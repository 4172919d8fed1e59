-- uses: flat_line_items
SELECT row_number() OVER (ORDER BY check_id) - 1 AS row_index,
       check_id,
       first(sold_at ORDER BY sold_at IS NULL, line_item_id) AS sold_at,
       coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_amount,
       count(item_name) AS num_items,
       first(cost_center ORDER BY cost_center IS NULL, line_item_id) AS cost_center,
       first(day_part ORDER BY day_part IS NULL, line_item_id) AS day_part,
       first(item_group ORDER BY group_lines DESC, item_group) AS top_group,
       first(is_beverage_on_check ORDER BY line_item_id) AS is_beverage_on_check
FROM (SELECT *, count(item_group) OVER (PARTITION BY check_id, item_group) AS group_lines FROM flat_line_items)
WHERE check_id IS NOT NULL
GROUP BY check_id
