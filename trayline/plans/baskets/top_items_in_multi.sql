-- uses: basket_item_revenue
SELECT row_number() OVER (ORDER BY count(*) DESC, min(transaction_id), item_name)::INT AS item_rank,
       item_name, count(*) AS frequency
FROM basket_item_revenue
GROUP BY item_name
QUALIFY item_rank <= 10
