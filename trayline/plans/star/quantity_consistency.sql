-- uses: fact_line_items
SELECT count(*) AS positive_lines,
       count(*) FILTER (quantity % 1 = 0) AS whole_after_rounding,
       coalesce(100 * whole_after_rounding / nullif(positive_lines, 0), 0) AS pct_after_rounding,
       count(*) FILTER (gross_revenue % price = 0) AS whole_before_rounding,
       coalesce(100 * whole_before_rounding / nullif(positive_lines, 0), 0) AS pct_before_rounding
FROM fact_line_items
WHERE gross_revenue > 0
