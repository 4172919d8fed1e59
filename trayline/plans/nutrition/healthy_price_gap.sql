-- uses: graded_items
SELECT item_cost_center AS cost_center, category,
       count(*) FILTER (nutri_score IN ('A', 'B')) AS healthy_lines,
       count(*) FILTER (nutri_score IN ('D', 'E')) AS unhealthy_lines,
       avg(price::DOUBLE) FILTER (nutri_score IN ('A', 'B')) AS healthy_price,
       avg(price::DOUBLE) FILTER (nutri_score IN ('D', 'E')) AS unhealthy_price,
       healthy_price / nullif(unhealthy_price, 0) AS price_ratio
FROM booked_lines
JOIN graded_items USING (item_id)
WHERE gross_revenue > 0
GROUP BY item_cost_center, category
