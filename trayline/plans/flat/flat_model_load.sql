-- uses: flat_line_items, flat_transactions, item_price_catalog, category_catalog
SELECT table_name, row_count, max_index, coalesce(control_total, 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'flat_line_items', count(*), max(row_index), sum(gross_revenue) FROM flat_line_items
    UNION ALL SELECT 'flat_transactions', count(*), max(row_index), sum(total_amount) FROM flat_transactions
    UNION ALL SELECT 'item_price_catalog', count(*), max(row_index), sum(price) FROM item_price_catalog
    UNION ALL SELECT 'category_catalog', count(*), max(row_index), 0 FROM category_catalog
) summary(table_name, row_count, max_index, control_total)
