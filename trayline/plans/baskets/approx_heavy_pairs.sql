-- uses: basket_members, ranked_pairs
SELECT *
FROM (SELECT item_a, item_b, frequency AS approx_frequency,
             (SELECT count(DISTINCT transaction_id) FROM basket_members) AS basket_count
      FROM ranked_pairs)
WHERE approx_frequency * 500 >= basket_count
