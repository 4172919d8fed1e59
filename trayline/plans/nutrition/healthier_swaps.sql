-- uses: graded_items
WITH sold AS (
    SELECT * FROM graded_items
    JOIN (SELECT item_id, count(*) AS line_count FROM booked_lines WHERE gross_revenue > 0 GROUP BY item_id)
        USING (item_id)
)
SELECT u.item_id, u.item_name, u.nutri_score, u.price, u.line_count,
       h.item_id AS swap_item_id, h.item_name AS swap_name, h.price AS swap_price,
       (h.price::DECIMAL(24, 2) * h.margin - u.price::DECIMAL(24, 2) * u.margin)::DECIMAL(24, 6) AS profit_change
FROM (FROM sold WHERE nutri_score IN ('D', 'E')) u
LEFT JOIN (FROM sold WHERE nutri_score IN ('A', 'B')) h
    ON u.item_cost_center = h.item_cost_center AND u.category = h.category
   AND u.item_name <> h.item_name AND h.price <= u.price
QUALIFY row_number() OVER (PARTITION BY u.item_id ORDER BY h.line_count DESC, h.item_id) = 1
