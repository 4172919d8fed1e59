-- uses: logged_item_grades
SELECT i.*, coalesce(g.nutri_score, 'C') AS nutri_score, g.graded_at IS NULL AS is_fallback
FROM booked_items i
LEFT JOIN logged_item_grades g USING (item_name, category, sub_category)
