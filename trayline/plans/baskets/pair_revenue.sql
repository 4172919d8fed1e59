-- uses: ranked_pairs
SELECT row_number() OVER (ORDER BY frequency DESC, total_revenue DESC, first_transaction_id, item_a, item_b)
           AS report_rank,
       item_a, item_b, frequency, total_revenue
FROM ranked_pairs
WHERE total_revenue > 0
