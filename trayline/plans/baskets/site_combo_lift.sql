WITH members AS (
    SELECT item_cost_center AS cost_center, transaction_id, item_name,
           sum(count(*)) OVER (PARTITION BY item_cost_center, transaction_id) AS basket_lines
    FROM booked_lines
    JOIN booked_items USING (item_id)
    GROUP BY item_cost_center, transaction_id, item_name
), profiles AS (
    SELECT cost_center, item_name, unit_profit, count(*) FILTER (basket_lines = 1) AS solo
    FROM (SELECT item_cost_center AS cost_center, item_name, avg(price::DOUBLE) * avg(margin::DOUBLE) AS unit_profit
          FROM booked_items GROUP BY ALL)
    JOIN members USING (cost_center, item_name)
    GROUP BY ALL
), pairs AS (
    SELECT cost_center,
           row_number() OVER (PARTITION BY cost_center
                              ORDER BY count(*) DESC, min(transaction_id), a.item_name, b.item_name)::INT
               AS pair_rank,
           a.item_name AS item_a, b.item_name AS item_b, count(*) AS frequency
    FROM members a
    JOIN members b USING (cost_center, transaction_id)
    WHERE a.item_name < b.item_name
    GROUP BY cost_center, a.item_name, b.item_name
    QUALIFY pair_rank <= 10
), lifts AS (
    SELECT p.*, a.solo AS solo_a, b.solo AS solo_b,
           (a.solo * b.unit_profit + b.solo * a.unit_profit) * 0.5 AS total_lift
    FROM pairs p
    JOIN profiles a ON p.cost_center = a.cost_center AND item_a = a.item_name
    JOIN profiles b ON p.cost_center = b.cost_center AND item_b = b.item_name
)
SELECT *, sum(total_lift) OVER (PARTITION BY cost_center) AS site_lift FROM lifts
