-- uses: combo_lift
SELECT coalesce(sum(total_lift), 0) AS overall_lift FROM combo_lift
