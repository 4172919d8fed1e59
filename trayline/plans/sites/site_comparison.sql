-- uses: check_totals
SELECT *,
       revenue::DOUBLE / check_count AS check_average,
       line_count / check_count AS items_per_check,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank
FROM (
    SELECT cost_center, count(*) AS check_count, sum(check_lines)::BIGINT AS line_count,
           sum(check_total)::DECIMAL(28, 2) AS revenue
    FROM check_totals
    GROUP BY cost_center
)
