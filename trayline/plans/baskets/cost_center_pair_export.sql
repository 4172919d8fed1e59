-- uses: ranked_pairs, name_profiles
SELECT row_number() OVER (ORDER BY total_revenue DESC, first_transaction_id, item_a, item_b) AS report_rank,
       a.cost_center, item_a AS item1, item_b AS item2, frequency, total_revenue
FROM ranked_pairs
JOIN name_profiles a ON item_a = a.item_name
JOIN name_profiles b ON item_b = b.item_name
WHERE a.cost_center = b.cost_center AND total_revenue > 0
