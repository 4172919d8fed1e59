-- uses: dim_items
SELECT coalesce(b.item_id, (SELECT coalesce(max(item_id), 0) FROM booked_items)
                           + row_number() OVER (PARTITION BY b.item_id IS NULL ORDER BY d.item_id)) AS item_id,
       item_name, item_group, category, sub_category, item_cost_center,
       coalesce(d.price, b.price) AS price,
       coalesce(d.margin, b.margin) AS margin,
       CASE WHEN b.item_id IS NULL THEN 'inserted'
            WHEN d.item_id IS NULL THEN 'kept'
            WHEN d.price = b.price AND d.margin = b.margin THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM booked_items b
FULL JOIN dim_items d USING (item_name, item_group, category, sub_category, item_cost_center)
