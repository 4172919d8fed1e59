-- uses: keyed_rows
WITH marked AS (
    SELECT k.check_id, k.cost_center, sold_at, p.item_name,
           sold_at > lag(sold_at) OVER (PARTITION BY k.check_id, k.cost_center ORDER BY sold_at)
                     + INTERVAL 30 MINUTE AS after_pause
    FROM keyed_rows k
    JOIN pos_lines p USING (src_row)
    WHERE sold_at IS NOT NULL AND k.check_id IS NOT NULL AND k.cost_center IS NOT NULL
)
SELECT check_id, cost_center, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS raw_rows,
       count(DISTINCT item_name) AS distinct_items
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY check_id, cost_center ORDER BY sold_at) AS visit
      FROM marked)
GROUP BY check_id, cost_center, visit
