-- uses: ranked_pairs, name_profiles, solo_counts
SELECT *, sum(total_lift) OVER (PARTITION BY scenario) AS overall_lift
FROM (
    SELECT scenario, pair_rank, item_a, item_b, rate::DOUBLE AS conversion_rate,
           coalesce(sa.single_frequency, 0) AS solo_a, coalesce(sb.single_frequency, 0) AS solo_b,
           (solo_a * b.unit_profit + solo_b * a.unit_profit) * rate * 0.85 * 1.2 AS total_lift
    FROM (SELECT *, unnest(['Low', 'Base', 'High']) AS scenario, unnest([0.3, 0.5, 0.8]) AS rate
          FROM ranked_pairs WHERE pair_rank <= 50)
    JOIN name_profiles a ON item_a = a.item_name
    JOIN name_profiles b ON item_b = b.item_name
    LEFT JOIN solo_counts sa ON item_a = sa.item_name
    LEFT JOIN solo_counts sb ON item_b = sb.item_name
)
