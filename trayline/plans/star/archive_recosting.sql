-- uses: first_listed_categories
WITH costed AS (
    SELECT transaction_id, gross_revenue::DECIMAL(24, 2) AS amount, i.margin AS booked,
           CASE WHEN i.item_id IS NOT NULL THEN coalesce(c.margin, 0) END AS restated
    FROM booked_lines l
    LEFT JOIN booked_items i ON l.item_id = i.item_id
    LEFT JOIN first_listed_categories c
        ON category = cat_level1 AND sub_category = cat_level2 AND item_cost_center = cat_cost_center
)
SELECT transaction_cost_center AS cost_center, date_trunc('month', sold_at)::DATE AS sale_month,
       count(*) AS line_count, count(*) FILTER (booked <> restated) AS changed_lines,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(amount * (1 - restated)), 0)::DECIMAL(34, 6) AS est_cost,
       coalesce(sum(amount * restated), 0)::DECIMAL(34, 6) AS est_profit,
       coalesce(sum(amount * booked), 0)::DECIMAL(34, 6) AS old_profit,
       (est_profit - old_profit)::DECIMAL(34, 6) AS profit_change
FROM costed
LEFT JOIN booked_checks USING (transaction_id)
GROUP BY 1, 2
