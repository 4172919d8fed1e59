-- uses: check_totals
WITH months AS (
    SELECT cost_center, date_trunc('month', sold_at)::DATE AS sale_month, count(*) AS check_count,
           sum(check_total)::DECIMAL(28, 2) AS revenue
    FROM check_totals
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
       (now.revenue - m.revenue)::DOUBLE / m.revenue AS month_growth,
       (now.revenue - y.revenue)::DOUBLE / y.revenue AS year_growth
FROM months now
LEFT JOIN months m
    ON m.cost_center = now.cost_center AND m.sale_month = now.sale_month - INTERVAL 1 MONTH AND m.revenue > 0
LEFT JOIN months y
    ON y.cost_center = now.cost_center AND y.sale_month = now.sale_month - INTERVAL 1 YEAR AND y.revenue > 0
