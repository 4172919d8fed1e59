-- uses: clean_lines
SELECT item_name, item_group, category, sub_category, cost_center AS item_cost_center,
       gross_revenue AS price
FROM clean_lines
WHERE gross_revenue > 0 AND category IS NOT NULL
GROUP BY item_name, item_group, category, sub_category, cost_center, gross_revenue
QUALIFY row_number() OVER (PARTITION BY item_name, item_group, category, sub_category, cost_center
                           ORDER BY count(*) DESC, gross_revenue) = 1
