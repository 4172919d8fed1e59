-- uses: graded_items
SELECT *, line_count / sum(line_count) OVER (PARTITION BY cost_center, sale_month) AS line_share
FROM (
    SELECT transaction_cost_center AS cost_center, date_trunc('month', sold_at)::DATE AS sale_month, nutri_score,
           count(*) AS line_count,
           count(*) FILTER (is_fallback) AS fallback_lines,
           sum(gross_revenue)::DECIMAL(28, 2) AS revenue,
           sum(gross_revenue::DECIMAL(24, 2) * margin)::DECIMAL(34, 6) AS est_profit
    FROM booked_lines
    JOIN graded_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
