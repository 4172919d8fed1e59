-- uses: clean_lines
SELECT cost_center, date_trunc('hour', sold_at) AS hour_start, count(*) AS line_count,
       coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS revenue
FROM clean_lines
WHERE sold_at IS NOT NULL
GROUP BY ALL
