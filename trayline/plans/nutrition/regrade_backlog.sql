-- uses: clean_lines, logged_item_grades
SELECT item_name, category, sub_category,
       CASE WHEN g.calls IS NULL THEN 'never_asked' ELSE 'no_valid_reply' END AS reason,
       coalesce(g.calls, 0) AS calls,
       count(*) AS line_count,
       sum(gross_revenue)::DECIMAL(28, 2) AS revenue
FROM clean_lines
LEFT JOIN logged_item_grades g USING (item_name, category, sub_category)
WHERE gross_revenue > 0 AND category IS NOT NULL AND coalesce(valid_calls, 0) = 0
GROUP BY item_name, category, sub_category, g.calls
