-- uses: basket_members, directed_pairs, name_profiles
SELECT antecedent, consequent, frequency,
       frequency / n AS support,
       frequency / a.baskets AS confidence,
       confidence / (c.baskets / n) AS lift,
       row_number() OVER (PARTITION BY antecedent ORDER BY frequency DESC, consequent) AS add_on_rank
FROM (SELECT *, (SELECT count(DISTINCT transaction_id) FROM basket_members) AS n FROM directed_pairs)
JOIN name_profiles a ON antecedent = a.item_name
JOIN name_profiles c ON consequent = c.item_name
