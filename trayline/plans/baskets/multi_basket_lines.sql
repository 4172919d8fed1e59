SELECT transaction_id, item_id, line_item_id, gross_revenue, item_name
FROM booked_lines
JOIN booked_items USING (item_id)
QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
