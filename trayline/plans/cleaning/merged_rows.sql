-- uses: keyed_rows
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY check_id, item_name, sale_date, sale_time_exact,
                                          is_beverage_on_check, cost_center, category_key) AS line_item_id
    FROM keyed_rows
    WHERE NOT null_key
), voted AS (
    SELECT *,
           count(category) OVER (PARTITION BY line_item_id, category) AS category_votes,
           count(day_part) OVER (PARTITION BY line_item_id, day_part) AS day_part_votes
    FROM numbered
)
SELECT check_id, item_name, sale_date, sale_time_exact, is_beverage_on_check, cost_center, category_key,
       max(gross_revenue) AS gross_revenue,
       first(category ORDER BY category_votes DESC, category) AS category,
       first(day_part ORDER BY day_part_votes DESC, day_part) AS day_part,
       arg_min(item_group, src_row) AS item_group,
       count(*) AS copies,
       min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at,
       min(src_row) AS first_src_row,
       line_item_id,
       sold_at
FROM voted
GROUP BY ALL
