-- uses: directed_pairs, name_profiles
WITH RECURSIVE strong AS (
    SELECT antecedent, consequent
    FROM directed_pairs
    JOIN name_profiles a ON antecedent = a.item_name
    JOIN name_profiles c ON consequent = c.item_name
    WHERE frequency >= 2 AND frequency * 20 >= a.baskets + c.baskets - frequency
), reachable AS (
    SELECT item_name, item_name AS relative FROM name_profiles WHERE baskets > 0
    UNION
    SELECT item_name, consequent FROM reachable JOIN strong ON relative = antecedent
)
SELECT item_name, min(relative) AS cluster_name, count(*) AS cluster_size,
       (SELECT count(*) FROM strong WHERE antecedent = item_name) AS links
FROM reachable
GROUP BY item_name
