-- uses: keyed_rows, similar_item_names
WITH RECURSIVE listed AS (
    SELECT DISTINCT item_name, category_key,
           regexp_replace(lower(strip_accents(item_name)), '[a-z]|[^0-9\pL]', '', 'g') AS telling
    FROM keyed_rows
    WHERE item_name IS NOT NULL
), links AS (
    SELECT unnest([name_a, name_b]) AS item_name, unnest([name_b, name_a]) AS other
    FROM similar_item_names
    JOIN listed a ON a.item_name = name_a
    JOIN listed b ON b.item_name = name_b AND a.category_key = b.category_key AND a.telling = b.telling
), reached AS (
    SELECT item_name, item_name AS origin FROM listed
    UNION
    SELECT other, origin FROM reached JOIN links USING (item_name)
), counted AS (
    SELECT item_name, count(*) AS raw_rows, list(DISTINCT cost_center) AS sites FROM keyed_rows GROUP BY item_name
)
SELECT origin AS item_name, first(c.item_name ORDER BY c.raw_rows DESC, c.item_name) AS product_name,
       max(c.raw_rows) FILTER (c.item_name = origin) AS raw_rows, count(*) AS spellings,
       list_unique(flatten(list(sites)))::BIGINT AS centers
FROM reached
JOIN counted c USING (item_name)
GROUP BY origin
