WITH lines AS (
    SELECT l.transaction_id, i.item_id, i.category, item_cost_center, c.check_id, transaction_cost_center
    FROM booked_lines l
    LEFT JOIN booked_items i ON l.item_id = i.item_id
    LEFT JOIN booked_checks c ON l.transaction_id = c.transaction_id
)
SELECT 'line_without_item' AS rule_name, count(*) AS rows_checked, count(*) FILTER (item_id IS NULL) AS violations
FROM lines
UNION ALL SELECT 'line_without_check', count(*), count(*) FILTER (check_id IS NULL) FROM lines
UNION ALL SELECT 'site_mismatch', count(*), count(*) FILTER (item_cost_center <> transaction_cost_center) FROM lines
UNION ALL SELECT 'check_without_lines', count(*),
                 count(*) FILTER (transaction_id NOT IN (SELECT transaction_id FROM lines))
          FROM booked_checks
UNION ALL SELECT 'check_without_time', count(*), count(*) FILTER (sold_at IS NULL) FROM booked_checks
UNION ALL SELECT 'beverage_flag_mismatch', count(*),
                 count(*) FILTER (has_beverage <> (transaction_id IN (
                     SELECT transaction_id FROM lines WHERE category = 'Beverage')))
          FROM booked_checks
UNION ALL SELECT 'item_without_margin', count(*), count(*) FILTER (margin = 0) FROM booked_items
UNION ALL SELECT 'item_never_sold', count(*), count(*) FILTER (item_id NOT IN (SELECT item_id FROM booked_lines))
          FROM booked_items
