SELECT transaction_id, item_name, sum(gross_revenue) AS revenue,
       sum(count(*)) OVER (PARTITION BY transaction_id) AS basket_lines
FROM booked_lines
JOIN booked_items USING (item_id)
GROUP BY transaction_id, item_name
