SELECT (3 - bit_count(grouping(item_cost_center, category, sub_category)))::INT AS depth,
       item_cost_center AS cost_center, category, sub_category,
       count(*) AS line_count,
       sum(coalesce(round_even((gross_revenue * 100)::BIGINT / nullif((price * 100)::BIGINT, 0), 0), 0))::BIGINT
           AS units,
       sum(gross_revenue)::DECIMAL(28, 2) AS revenue,
       sum(gross_revenue::DECIMAL(24, 2) * (1 - margin))::DECIMAL(34, 6) AS est_cost,
       sum(gross_revenue::DECIMAL(24, 2) * margin)::DECIMAL(34, 6) AS est_profit
FROM booked_lines
JOIN booked_items USING (item_id)
GROUP BY ROLLUP (item_cost_center, category, sub_category)
HAVING count(*) > 0
