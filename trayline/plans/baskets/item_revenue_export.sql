-- uses: basket_item_revenue, name_profiles
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, min(transaction_id), item_name) AS report_rank,
       item_name, cost_center, count(*) AS frequency, sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM basket_item_revenue
JOIN name_profiles USING (item_name)
GROUP BY item_name, cost_center
HAVING total_revenue > 0
