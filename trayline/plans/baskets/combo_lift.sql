-- uses: top_pairs, name_profiles
SELECT *, sum(total_lift) OVER () AS overall_lift
FROM (
    SELECT pair_rank, item_a, item_b, frequency, a.solo AS solo_a, b.solo AS solo_b,
           a.unit_profit AS unit_profit_a, b.unit_profit AS unit_profit_b,
           solo_a * unit_profit_b * 0.5 AS lift_a, solo_b * unit_profit_a * 0.5 AS lift_b,
           lift_a + lift_b AS total_lift
    FROM top_pairs
    JOIN name_profiles a ON item_a = a.item_name
    JOIN name_profiles b ON item_b = b.item_name
)
