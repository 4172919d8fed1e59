-- uses: modal_price, first_listed_categories, logged_item_grades
SELECT row_number() OVER (ORDER BY item_name, item_group, category, sub_category, item_cost_center) AS item_id,
       item_name, item_group, category, sub_category, price, item_cost_center,
       coalesce(c.cat_level1, '0') AS cat_level1,
       coalesce(c.cat_level2, '0') AS cat_level2,
       coalesce(c.cat_cost_center, '0') AS cat_cost_center,
       coalesce(c.margin, 0)::DECIMAL(5, 4) AS margin,
       coalesce(c.category_id, 0) AS category_id,
       coalesce(price::DECIMAL(24, 2) * (1 - c.margin), 0)::DECIMAL(24, 6) AS est_cost,
       coalesce(g.nutri_score, 'C') AS nutri_score
FROM modal_price
LEFT JOIN logged_item_grades g USING (item_name, category, sub_category)
LEFT JOIN first_listed_categories c
    ON category = c.cat_level1 AND sub_category = c.cat_level2 AND item_cost_center = c.cat_cost_center
