WITH menu AS (
    SELECT item_cost_center AS cost_center, item_name, count(line_item_id) AS line_count,
           coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(gross_revenue::DECIMAL(24, 2) * margin), 0)::DECIMAL(34, 6) AS est_profit
    FROM booked_items
    LEFT JOIN booked_lines USING (item_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS profit_rank,
           sum(est_profit) OVER best_first - est_profit AS earned_before,
           sum(greatest(est_profit, 0)) OVER (PARTITION BY cost_center) AS all_earned
    FROM menu
    WINDOW best_first AS (PARTITION BY cost_center ORDER BY est_profit DESC, item_name)
)
SELECT * EXCLUDE (earned_before, all_earned),
       CASE WHEN est_profit <= 0 THEN 'D'
            WHEN earned_before * 100 < all_earned * 80 THEN 'A'
            WHEN earned_before * 100 < all_earned * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
