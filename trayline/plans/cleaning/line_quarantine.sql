-- uses: keyed_rows
SELECT src_row,
       concat_ws(',',
           CASE WHEN null_key THEN 'null_key' END,
           CASE WHEN NOT regexp_full_match(sale_time_exact, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
                THEN 'bad_time' END,
           CASE WHEN NOT regexp_full_match(lower(is_beverage_on_check), '[\t-\r\x85\pZ]*(yes|no)[\t-\r\x85\pZ]*')
                THEN 'bad_flag' END,
           CASE WHEN category IS NULL THEN 'null_category' END,
           CASE WHEN gross_revenue IS NULL THEN 'null_revenue' END) AS faults,
       null_key AS quarantined
FROM keyed_rows
WHERE faults <> ''
