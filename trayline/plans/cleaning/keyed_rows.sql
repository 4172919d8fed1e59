-- uses: category_keys
SELECT p.* REPLACE (regexp_replace(p.item_name, '(?s)^.*? - ', '') AS item_name),
       split_part(p.item_name, ' - ', 1) AS item_group,
       coalesce(k.category_key, 'nan') AS category_key,
       CASE WHEN regexp_full_match(sale_time_exact, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
            THEN sale_date + try_cast(sale_time_exact AS TIME) END AS sold_at,
       check_id IS NULL OR p.item_name IS NULL OR sale_date IS NULL OR sale_time_exact IS NULL
           OR is_beverage_on_check IS NULL OR cost_center IS NULL AS null_key
FROM pos_lines p
LEFT JOIN category_keys k ON p.category = k.category
