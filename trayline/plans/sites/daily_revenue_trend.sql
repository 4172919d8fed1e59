-- uses: check_totals
WITH timed AS (
    SELECT *, sold_at::DATE AS sale_date FROM check_totals WHERE sold_at IS NOT NULL
), calendar AS (
    SELECT cost_center, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM timed
    GROUP BY cost_center
), days AS (
    SELECT cost_center, sale_date, count(transaction_id) AS check_count,
           coalesce(sum(check_total), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar
    LEFT JOIN timed USING (cost_center, sale_date)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN count(*) OVER one_week = 7 THEN (sum(revenue) OVER one_week)::DOUBLE / 7 END AS average_7,
       CASE WHEN count(*) OVER four_weeks = 28 THEN (sum(revenue) OVER four_weeks)::DOUBLE / 28 END AS average_28
FROM days
WINDOW one_week AS (PARTITION BY cost_center ORDER BY sale_date ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY cost_center ORDER BY sale_date ROWS 27 PRECEDING)
