-- uses: ranked_pairs
SELECT item_a AS antecedent, item_b AS consequent, frequency FROM ranked_pairs
UNION ALL
SELECT item_b, item_a, frequency FROM ranked_pairs
