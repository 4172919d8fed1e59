SELECT check_id,
       count(DISTINCT cost_center) AS cost_centers,
       count(DISTINCT sale_date) AS sale_dates,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date,
       count(*) AS raw_rows
FROM pos_lines
WHERE check_id IS NOT NULL
GROUP BY check_id
HAVING cost_centers > 1 OR sale_dates > 1
