-- uses: clean_lines, first_listed_categories
WITH sold AS (
    SELECT category, sub_category, cost_center, count(*) AS line_count,
           coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM clean_lines
    GROUP BY ALL
)
SELECT category, sub_category, cost_center,
       CASE WHEN category IS NULL THEN 'no_category'
            WHEN category_id IS NOT NULL THEN 'no_margin_group'
            WHEN EXISTS (
                FROM menu_categories m
                WHERE m.cat_cost_center = cost_center
                  AND strip_accents(replace(m.cat_level1 || '|' || m.cat_level2, chr(160), ' '))
                    = strip_accents(replace(category || '|' || sub_category, chr(160), ' '))
            ) THEN 'accent_mismatch'
            ELSE 'unlisted' END AS reason,
       line_count, revenue
FROM sold
LEFT JOIN first_listed_categories
    ON category = cat_level1 AND sub_category = cat_level2 AND cost_center = cat_cost_center
WHERE margin IS NULL
