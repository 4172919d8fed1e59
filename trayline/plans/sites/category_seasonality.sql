WITH sales AS (
    SELECT category, sub_category, sold_at::DATE AS sale_date, month(sold_at)::INT AS month_of_year, gross_revenue
    FROM booked_lines
    JOIN booked_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    WHERE sold_at IS NOT NULL
), months AS (
    SELECT month_of_year, count(DISTINCT sale_date) AS trading_days FROM sales GROUP BY ALL
), cells AS (
    SELECT category, sub_category, month_of_year, trading_days,
           coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT *, unnest(range(1, 13))::INT AS month_of_year FROM (SELECT DISTINCT category, sub_category FROM sales))
    JOIN months USING (month_of_year)
    LEFT JOIN sales USING (category, sub_category, month_of_year)
    GROUP BY ALL
)
SELECT *,
       revenue::DOUBLE / trading_days AS daily_revenue,
       daily_revenue / (nullif(sum(revenue) OVER all_year, 0)::DOUBLE / sum(trading_days) OVER all_year)
           AS seasonal_index
FROM cells
WINDOW all_year AS (PARTITION BY category, sub_category)
