-- uses: fact_line_items as booked_lines, dim_items as booked_items, scenario_lift
SELECT * FROM scenario_lift
