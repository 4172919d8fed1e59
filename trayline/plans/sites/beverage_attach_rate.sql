WITH dishes AS (
    SELECT DISTINCT transaction_cost_center AS cost_center, transaction_id, has_beverage, item_name
    FROM booked_lines
    JOIN booked_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    WHERE category <> 'Beverage'
), sites AS (
    SELECT cost_center,
           count(DISTINCT transaction_id) FILTER (has_beverage) / count(DISTINCT transaction_id) AS site_rate
    FROM dishes
    GROUP BY cost_center
)
SELECT cost_center, item_name, count(*) AS check_count, count(*) FILTER (has_beverage) AS with_beverage,
       with_beverage / check_count AS attach_rate, site_rate, attach_rate < site_rate AS below_site
FROM dishes
JOIN sites USING (cost_center)
GROUP BY cost_center, item_name, site_rate
