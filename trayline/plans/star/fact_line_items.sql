-- uses: clean_lines, dim_items
SELECT line_item_id,
       dense_rank() OVER (ORDER BY check_id) AS transaction_id,
       coalesce(i.item_id, 0) AS item_id,
       coalesce(l.gross_revenue, 0)::DECIMAL(18, 2) AS gross_revenue,
       coalesce(i.margin, 0)::DECIMAL(5, 4) AS margin,
       price,
       coalesce(l.gross_revenue::DECIMAL(24, 2) * (1 - i.margin), 0)::DECIMAL(24, 6) AS est_cost,
       coalesce(l.gross_revenue::DECIMAL(24, 2) * i.margin, 0)::DECIMAL(24, 6) AS est_profit,
       coalesce(round_even((l.gross_revenue * 100)::BIGINT / (price * 100)::BIGINT, 0), 0)::BIGINT AS quantity
FROM (SELECT *, cost_center AS item_cost_center FROM clean_lines) l
LEFT JOIN dim_items i USING (item_name, item_group, category, sub_category, item_cost_center)
