SELECT *,
       CASE margin_group WHEN 'Beverage' THEN 0.6 WHEN 'Food' THEN 0.4 WHEN 'Snacks' THEN 0.3
       END::DECIMAL(5, 4) AS margin
FROM menu_categories
