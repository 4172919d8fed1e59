-- uses: dedupe_lines
WITH prices AS (
    SELECT item_name, cost_center, gross_revenue AS price
    FROM dedupe_lines
    WHERE gross_revenue > 0
    GROUP BY item_name, cost_center, gross_revenue
    QUALIFY row_number() OVER (PARTITION BY item_name, cost_center ORDER BY count(*) DESC, gross_revenue) = 1
)
SELECT item_name, count(*) AS centers, min(price) AS min_price, max(price) AS max_price,
       first(cost_center ORDER BY price, cost_center) AS cheapest_center,
       first(cost_center ORDER BY price DESC, cost_center) AS dearest_center,
       (max_price - min_price)::DOUBLE / min_price AS spread
FROM prices
GROUP BY item_name
HAVING centers > 1
