-- uses: keyed_rows, dedupe_lines
WITH stages AS (
    SELECT 'raw' AS stage, cost_center, sale_date, gross_revenue FROM keyed_rows
    UNION ALL SELECT 'null_key', cost_center, sale_date, gross_revenue FROM keyed_rows WHERE null_key
    UNION ALL SELECT 'clean', cost_center, sale_date, gross_revenue FROM dedupe_lines
), cells AS (
    SELECT cost_center, date_trunc('month', sale_date)::DATE AS sale_month,
           count(*) FILTER (stage = 'raw') AS raw_rows,
           count(*) FILTER (stage = 'null_key') AS null_key_rows,
           count(*) FILTER (stage = 'clean') AS clean_rows,
           coalesce(sum(gross_revenue) FILTER (stage = 'raw'), 0)::DECIMAL(28, 2) AS raw_revenue,
           coalesce(sum(gross_revenue) FILTER (stage = 'null_key'), 0)::DECIMAL(28, 2) AS null_key_revenue,
           coalesce(sum(gross_revenue) FILTER (stage = 'clean'), 0)::DECIMAL(28, 2) AS clean_revenue
    FROM stages
    GROUP BY ALL
)
SELECT cost_center, sale_month,
       raw_rows, null_key_rows, raw_rows - null_key_rows - clean_rows AS repeat_rows, clean_rows,
       raw_revenue, null_key_revenue,
       (raw_revenue - null_key_revenue - clean_revenue)::DECIMAL(28, 2) AS repeat_revenue, clean_revenue
FROM cells
