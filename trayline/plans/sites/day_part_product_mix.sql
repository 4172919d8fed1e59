SELECT *,
       line_count / sum(line_count) OVER occasion AS line_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER occasion, 0) AS revenue_share
FROM (
    SELECT transaction_cost_center AS cost_center, day_part, category, sub_category, count(*) AS line_count,
           count(DISTINCT transaction_id) AS check_count, sum(gross_revenue)::DECIMAL(28, 2) AS revenue
    FROM booked_lines
    JOIN booked_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    GROUP BY ALL
)
WINDOW occasion AS (PARTITION BY cost_center, day_part)
