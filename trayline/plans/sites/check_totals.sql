SELECT transaction_id, transaction_cost_center AS cost_center, sold_at, day_part,
       count(line_item_id) AS check_lines,
       coalesce(sum(gross_revenue), 0) AS check_total
FROM booked_checks
LEFT JOIN booked_lines USING (transaction_id)
GROUP BY ALL
