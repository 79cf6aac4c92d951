WITH cells AS (
    SELECT 'raw_co2' AS table_name, *
    FROM raw_co2 UNPIVOT INCLUDE NULLS (
        figure FOR column_name IN (COLUMNS(* EXCLUDE (line_no, iso_code, country, year))))
    UNION ALL
    SELECT 'raw_energy', *
    FROM raw_energy UNPIVOT INCLUDE NULLS (
        figure FOR column_name IN (COLUMNS(* EXCLUDE (line_no, iso_code, country, year))))
), measures AS (
    SELECT 'raw_co2' AS table_name, column_name FROM (DESCRIBE raw_co2) WHERE column_type = 'DOUBLE'
    UNION ALL
    SELECT 'raw_energy', column_name FROM (DESCRIBE raw_energy) WHERE column_type = 'DOUBLE'
)
SELECT table_name, column_name,
       count(line_no) - count(figure) AS null_rows,
       count(*) FILTER (isnan(figure)) AS nan_rows,
       count(*) FILTER (isfinite(figure)) AS filled_rows,
       count(*) FILTER (figure < 0) AS negative_rows,
       min(figure) FILTER (isfinite(figure)) AS min_value,
       max(figure) FILTER (isfinite(figure)) AS max_value,
       count(DISTINCT iso_code) FILTER (isfinite(figure)) AS countries,
       min(year) FILTER (isfinite(figure)) AS first_year,
       max(year) FILTER (isfinite(figure)) AS last_year
FROM measures LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
