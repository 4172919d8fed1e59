-- uses: basket_item_revenue
SELECT item_name, count(*) AS frequency, min(transaction_id) AS first_transaction_id,
       sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM basket_item_revenue
GROUP BY item_name
