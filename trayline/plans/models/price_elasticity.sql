WITH amounts AS (
    SELECT category, sub_category, item_cost_center, item_id, date_trunc('month', sold_at) AS sale_month,
           gross_revenue, count(*) AS n
    FROM booked_lines
    JOIN booked_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    WHERE gross_revenue > 0 AND sold_at IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT category, sub_category, item_id,
           ln(first(gross_revenue ORDER BY n DESC, gross_revenue)) AS x,
           ln(sum(n) / sum(sum(n)) OVER (PARTITION BY item_cost_center, sale_month)) AS y
    FROM amounts
    GROUP BY category, sub_category, item_cost_center, item_id, sale_month
), centered AS (
    SELECT *, x - avg(x) OVER item AS dx, y - avg(y) OVER item AS dy
    FROM cells
    WINDOW item AS (PARTITION BY item_id)
    QUALIFY min(x) OVER item < max(x) OVER item
)
SELECT category, sub_category, count(DISTINCT item_id) AS item_count, count(*) AS cell_count,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centered
GROUP BY ALL
