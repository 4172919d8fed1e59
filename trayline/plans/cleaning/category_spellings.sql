-- uses: category_keys
SELECT *,
       count(*) OVER (PARTITION BY category_key) AS spellings,
       first_value(category) OVER (PARTITION BY category_key ORDER BY line_count DESC, category) AS preferred
FROM category_keys
