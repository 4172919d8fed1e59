SELECT row_number() OVER (ORDER BY src_row) - 1 AS row_index,
       row_number() OVER (ORDER BY src_row) AS line_item_id,
       check_id::VARCHAR AS check_id,
       regexp_replace(p.item_name, '(?s)^.*? - ', '') AS item_name,
       regexp_replace(p.item_name, '(?s) - .*', '') AS item_group,
       regexp_replace(p.category, '(?s)>.*', '') AS category,
       regexp_replace(p.category, '(?s)^.*>', '') AS sub_category,
       cost_center, day_part,
       CASE WHEN regexp_full_match(sale_time_exact, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN sale_date + try_cast(sale_time_exact AS TIME) END AS sold_at,
       coalesce(regexp_full_match(lower(p.is_beverage_on_check), '[\t-\r\x85\pZ]*yes[\t-\r\x85\pZ]*'), false)
           AS is_beverage_on_check,
       gross_revenue
FROM pos_lines p
