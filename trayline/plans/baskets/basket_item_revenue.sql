-- uses: basket_members
SELECT transaction_id, item_name, revenue::DECIMAL(28, 2) AS revenue
FROM basket_members
WHERE basket_lines > 1
