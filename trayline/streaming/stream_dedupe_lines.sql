-- uses: merged_rows
SELECT check_id, item_name, sale_date, sale_time_exact, is_beverage_on_check, cost_center, category_key,
       gross_revenue, copies, first_src_row
FROM merged_rows
