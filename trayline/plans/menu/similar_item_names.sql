-- uses: keyed_rows
WITH names AS (
    SELECT item_name, count(*) AS lines,
           lower(regexp_replace(strip_accents(replace(item_name, '™', 'TM')), '[^A-Za-z0-9]', '', 'g')) AS form
    FROM keyed_rows
    GROUP BY item_name
    HAVING form <> ''
)
SELECT a.item_name AS name_a, b.item_name AS name_b, levenshtein(a.form, b.form)::INT AS distance,
       a.lines AS lines_a, b.lines AS lines_b
FROM (SELECT *, length(form) + unnest([-1, 0, 1]) AS partner_length FROM names) a
JOIN names b ON partner_length = length(b.form) AND a.item_name < b.item_name
WHERE distance <= 1
