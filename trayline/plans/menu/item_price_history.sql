-- uses: dedupe_lines
WITH amounts AS (
    SELECT item_name, cost_center, date_trunc('month', sale_date)::DATE AS sale_month, gross_revenue, count(*) AS n
    FROM dedupe_lines
    WHERE gross_revenue > 0
    GROUP BY ALL
), months AS (
    SELECT item_name, cost_center, sale_month, first(gross_revenue ORDER BY n DESC, gross_revenue) AS price,
           sum(n) AS lines
    FROM amounts
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_name, cost_center ORDER BY sale_month)
              - row_number() OVER (PARTITION BY item_name, cost_center, price ORDER BY sale_month) AS run
    FROM months
)
SELECT item_name, cost_center, min(sale_month) AS valid_from,
       lead(min(sale_month)) OVER (PARTITION BY item_name, cost_center ORDER BY min(sale_month)) AS valid_to,
       price, sum(lines)::BIGINT AS line_count
FROM runs
GROUP BY item_name, cost_center, price, run
