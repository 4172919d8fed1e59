-- uses: logged_calls
SELECT request_id, item_name, coalesce(letter, 'C') AS nutri_score,
       CASE WHEN reply IS NULL THEN 'failed' WHEN letter IS NULL THEN 'invalid' ELSE 'graded' END AS status
FROM logged_calls
