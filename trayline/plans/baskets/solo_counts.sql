-- uses: top_pairs, name_profiles
SELECT item_name, solo AS single_frequency
FROM name_profiles
WHERE solo > 0 AND item_name IN (SELECT unnest([item_a, item_b]) FROM top_pairs)
