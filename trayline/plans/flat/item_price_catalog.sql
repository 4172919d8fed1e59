-- uses: flat_line_items
SELECT row_number() OVER (ORDER BY item_name, item_group, category, sub_category, price, cost_center) - 1
           AS row_index,
       *
FROM (SELECT DISTINCT item_name, item_group, category, sub_category, gross_revenue AS price, cost_center
      FROM flat_line_items)
