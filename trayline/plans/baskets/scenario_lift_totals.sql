-- uses: scenario_lift
SELECT scenario, coalesce(sum(total_lift), 0) AS overall_lift
FROM (VALUES ('Low'), ('Base'), ('High')) scenarios(scenario)
LEFT JOIN scenario_lift USING (scenario)
GROUP BY scenario
