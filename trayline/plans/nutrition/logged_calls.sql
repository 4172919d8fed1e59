SELECT DISTINCT request_id, requested_at, item_name, category, sub_category, reply,
       nullif(upper(regexp_extract(reply, '^[\t-\r\x85\pZ]*([A-Ea-e])[\t-\r\x85\pZ]*$', 1)), '') AS letter
FROM grade_replies
