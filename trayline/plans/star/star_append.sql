-- uses: dim_items, fact_transactions, fact_line_items, item_dimension_merge
WITH merged_ids AS (
    SELECT d.item_id, min(m.item_id) AS merged_id
    FROM dim_items d
    JOIN item_dimension_merge m USING (item_name, item_group, category, sub_category, item_cost_center)
    GROUP BY ALL
)
SELECT *, false AS is_new FROM booked_lines
UNION ALL
SELECT (SELECT coalesce(max(line_item_id), 0) FROM booked_lines) + row_number() OVER (ORDER BY line_item_id),
       (SELECT coalesce(max(transaction_id), 0) FROM booked_checks) + dense_rank() OVER (ORDER BY check_id),
       coalesce(merged_id, 0), gross_revenue, true
FROM fact_line_items
JOIN fact_transactions USING (transaction_id)
LEFT JOIN merged_ids USING (item_id)
WHERE check_id NOT IN (SELECT check_id FROM booked_checks)
