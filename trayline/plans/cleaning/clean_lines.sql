-- uses: merged_rows
SELECT line_item_id, check_id, item_name, item_group,
       regexp_replace(regexp_replace(m.category, '(?s)>.*', ''), padding, '', 'g') AS category,
       regexp_replace(regexp_replace(m.category, '^[^>]*>', ''), padding, '', 'g') AS sub_category,
       cost_center, day_part, sold_at,
       lower(regexp_replace(is_beverage_on_check, padding, '', 'g')) = 'yes' AS has_beverage,
       gross_revenue
FROM (SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding FROM merged_rows) m
