WITH judged AS (
    SELECT table_name, measure,
           CASE WHEN iso_code NOT IN (SELECT iso_code FROM $loaded_countries) THEN 'orphan'
                WHEN place > 1 THEN 'repeat' ELSE 'loaded' END AS fate
    FROM (
        SELECT * FROM $built_facts
        UNION ALL BY NAME
        SELECT 'paises' AS table_name, iso_code FROM $build_countries
    )
)
SELECT table_name, safe_rows + count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'repeat') AS repeat_rows,
       sum(measure) FILTER (fate = 'loaded') AS measure_total
FROM $warehouse_tables LEFT JOIN judged USING (table_name)
GROUP BY table_name, safe_rows
