WITH countries AS $build_countries, judged AS (
    SELECT 'paises' AS table_name,
           regiao_code NOT IN (SELECT regiao_code FROM $build_regions) AS bad
    FROM countries
    UNION ALL
    SELECT table_name, copies > 1 OR iso_code NOT IN (SELECT iso_code FROM countries)
    FROM $built_facts
)
SELECT table_name, safe_rows + count(bad) AS built_rows, count(*) FILTER (bad) AS bad_rows,
       NOT EXISTS (SELECT 1 FROM judged WHERE bad) AS published
FROM $warehouse_tables LEFT JOIN judged USING (table_name)
GROUP BY table_name, safe_rows
