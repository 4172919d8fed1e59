-- DuckDB has no NFKD. This stands in for it on accented letters, no-break spaces and the
-- trade mark sign.
SELECT category,
       regexp_replace(strip_accents(replace(replace(category, chr(160), ' '), '™', 'TM')),
                      '[^\x00-\x7f]', '', 'g') AS category_key,
       count(*) AS line_count
FROM pos_lines
WHERE category IS NOT NULL
GROUP BY category
