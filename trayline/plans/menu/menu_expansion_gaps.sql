WITH paid AS (
    SELECT item_cost_center AS cost_center, item_name, transaction_id, gross_revenue
    FROM booked_lines JOIN booked_items USING (item_id)
    WHERE gross_revenue > 0
), sites AS (
    SELECT cost_center, count(DISTINCT transaction_id) AS traffic FROM paid GROUP BY ALL
), names AS (
    SELECT item_name, list(cost_center) AS sellers, sum(sales)::DECIMAL(28, 2) AS revenue_elsewhere,
           sum(traffic) AS their_traffic
    FROM (SELECT cost_center, item_name, sum(gross_revenue) AS sales FROM paid GROUP BY ALL)
    JOIN sites USING (cost_center)
    GROUP BY item_name
), gaps AS (
    SELECT cost_center, item_name, len(sellers) AS selling_centers, revenue_elsewhere,
           (revenue_elsewhere * 100 * traffic)::DOUBLE / their_traffic / 100 AS expected_revenue
    FROM sites
    JOIN names ON NOT list_contains(sellers, cost_center)
)
SELECT cost_center,
       row_number() OVER (PARTITION BY cost_center ORDER BY expected_revenue DESC, item_name)::INT AS gap_rank,
       * EXCLUDE (cost_center)
FROM gaps
QUALIFY gap_rank <= 10
