-- uses: ranked_pairs
SELECT item_a, item_b, frequency, first_transaction_id FROM ranked_pairs
