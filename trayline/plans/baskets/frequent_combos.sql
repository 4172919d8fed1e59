-- uses: basket_members
WITH RECURSIVE occurrences AS (
    SELECT transaction_id, [item_name] AS item_names, revenue FROM basket_members
    UNION ALL
    SELECT transaction_id, list_append(item_names, item_name), o.revenue + m.revenue
    FROM occurrences o
    JOIN basket_members m USING (transaction_id)
    WHERE item_name > item_names[-1] AND len(item_names) < 4
    QUALIFY count(*) OVER (PARTITION BY item_names, item_name)
        >= (SELECT greatest(5, count(DISTINCT transaction_id) / 2000) FROM basket_members)
)
SELECT item_names, len(item_names)::INT AS combo_size, count(*) AS frequency,
       sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM occurrences
WHERE len(item_names) > 1
GROUP BY item_names
