-- uses: flat_line_items
SELECT row_number() OVER (ORDER BY category, sub_category, cost_center) - 1 AS row_index, *
FROM (SELECT DISTINCT category, sub_category, cost_center FROM flat_line_items)
