WITH monthly AS (
    SELECT transaction_cost_center AS cost_center, date_trunc('month', sold_at)::DATE AS sale_month, item_id,
           sum((gross_revenue * 100)::BIGINT) AS cents,
           sum(coalesce(round_even((gross_revenue * 100)::BIGINT / nullif((price * 100)::BIGINT, 0), 0), 0)::BIGINT)
               AS units
    FROM booked_lines
    JOIN booked_items USING (item_id)
    JOIN booked_checks USING (transaction_id)
    WHERE gross_revenue > 0 AND sold_at IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT cost_center, (sale_month + INTERVAL 1 YEAR)::DATE AS sale_month, item_id,
           cents AS prior_cents, units AS prior_units
    FROM monthly
), sums AS (
    SELECT cost_center, sale_month, sum(cents) AS all_now, sum(prior_cents) AS all_before,
           coalesce(sum(cents) FILTER (continues), 0) AS now,
           coalesce(sum(prior_cents) FILTER (continues), 0) AS before,
           coalesce(sum((2 * units * prior_cents + prior_units) // nullif(2 * prior_units, 0)) FILTER (continues), 0)
               AS bases,
           sum(prior_units) FILTER (continues) AS units_before,
           coalesce((2 * sum(units) FILTER (continues) * before + units_before) // (2 * units_before), 0) AS pooled
    FROM (
        SELECT *, units > 0 AND prior_units > 0 AS continues
        FROM monthly FULL JOIN earlier USING (cost_center, sale_month, item_id)
    )
    GROUP BY cost_center, sale_month
)
SELECT cost_center, sale_month,
       (all_now * 0.01)::DECIMAL(28, 2) AS revenue, (all_before * 0.01)::DECIMAL(28, 2) AS prior_revenue,
       ((now - bases) * 0.01)::DECIMAL(28, 2) AS price_effect,
       ((bases - pooled) * 0.01)::DECIMAL(28, 2) AS mix_effect,
       ((pooled - before) * 0.01)::DECIMAL(28, 2) AS volume_effect,
       ((all_now - now - all_before + before) * 0.01)::DECIMAL(28, 2) AS range_effect
FROM sums
WHERE all_now > 0 AND all_before > 0
