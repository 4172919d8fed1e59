-- uses: dim_categories, dim_items, fact_transactions, fact_line_items
SELECT table_name, row_count, coalesce(max_id, 0) AS max_id,
       coalesce(control_total, 0)::DECIMAL(34, 6) AS control_total
FROM (
    SELECT 'dim_categories', count(*), max(category_id), sum(margin) FROM dim_categories
    UNION ALL SELECT 'dim_items', count(*), max(item_id), sum(price) FROM dim_items
    UNION ALL SELECT 'fact_transactions', count(*), max(transaction_id), sum(total_amount) FROM fact_transactions
    UNION ALL SELECT 'fact_line_items', count(*), max(line_item_id), sum(gross_revenue) FROM fact_line_items
) summary(table_name, row_count, max_id, control_total)
