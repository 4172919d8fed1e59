-- uses: basket_members, top_pairs
SELECT transaction_id, item_name
FROM basket_members
WHERE basket_lines = 1 AND item_name IN (SELECT unnest([item_a, item_b]) FROM top_pairs)
