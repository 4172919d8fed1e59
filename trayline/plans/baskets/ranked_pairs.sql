-- uses: basket_members
SELECT row_number() OVER (ORDER BY frequency DESC, first_transaction_id, item_a, item_b)::INT AS pair_rank, *
FROM (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS frequency,
           min(a.transaction_id) AS first_transaction_id,
           sum(a.revenue + b.revenue)::DECIMAL(28, 2) AS total_revenue
    FROM basket_members a
    JOIN basket_members b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
    GROUP BY ALL
)
