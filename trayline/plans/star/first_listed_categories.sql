-- uses: dim_categories
SELECT * FROM dim_categories
QUALIFY row_number() OVER (PARTITION BY cat_level1, cat_level2, cat_cost_center ORDER BY category_id) = 1
