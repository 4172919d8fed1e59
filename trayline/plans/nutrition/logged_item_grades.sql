-- uses: logged_calls
SELECT item_name, category, sub_category,
       coalesce(latest, 'C') AS nutri_score,
       max(requested_at) FILTER (letter IS NOT NULL) AS graded_at,
       count(*) AS calls,
       count(letter) AS valid_calls,
       count(*) FILTER (letter = latest) AS agreeing_calls
FROM (
    SELECT *, first_value(letter) OVER (PARTITION BY item_name, category, sub_category
                                        ORDER BY letter IS NULL, requested_at DESC, request_id DESC) AS latest
    FROM logged_calls
)
GROUP BY item_name, category, sub_category, latest
