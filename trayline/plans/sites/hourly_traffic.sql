-- uses: check_totals
WITH timed AS (
    SELECT cost_center, isodow(sold_at)::INT AS iso_weekday, hour(sold_at)::INT AS hour_of_day, check_total,
           count(DISTINCT sold_at::DATE) OVER (PARTITION BY cost_center, isodow(sold_at)) AS open_days
    FROM check_totals
    WHERE sold_at IS NOT NULL
)
SELECT cost_center, iso_weekday, hour_of_day, count(*) AS check_count,
       sum(check_total)::DECIMAL(28, 2) AS revenue, open_days, count(*) / open_days AS checks_per_day,
       row_number() OVER (PARTITION BY cost_center, iso_weekday ORDER BY count(*) DESC, hour_of_day) = 1 AS is_peak
FROM timed
GROUP BY cost_center, iso_weekday, hour_of_day, open_days
