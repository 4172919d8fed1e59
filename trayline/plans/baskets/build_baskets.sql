SELECT transaction_id,
       list(item_name ORDER BY line_item_id) AS item_names,
       count(*) AS line_count,
       count(DISTINCT item_name) AS distinct_names,
       CASE WHEN count(*) = 1 THEN 'solo' ELSE 'multi' END AS basket_kind
FROM booked_lines
JOIN booked_items USING (item_id)
GROUP BY transaction_id
