-- uses: dim_items
SELECT item_id, item_name, category, sub_category,
       CASE WHEN length(item_name) > 200 THEN 'C'
            WHEN list_has_any(words, ['soda', 'energy', 'candy', 'fried']) THEN 'E'
            WHEN list_has_any(words, ['water', 'unsweetened', 'coffee', 'fruit', 'vegetable']) THEN 'A'
            ELSE 'C' END AS nutri_score,
       CASE WHEN length(item_name) > 200 THEN 'failed'
            WHEN nutri_score = 'C' THEN 'invalid'
            ELSE 'graded' END AS status
FROM (
    SELECT * EXCLUDE (nutri_score),
           string_split(lower(regexp_replace(concat_ws(' ', item_name, category, sub_category),
                                             '[^A-Za-z]', ' ', 'g')), ' ') AS words
    FROM dim_items
)
