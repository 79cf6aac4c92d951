WITH energy_columns AS (
    SELECT list(stem || '_' || measure ORDER BY stem, measure) AS expected
    FROM unnest(['biofuel', 'coal', 'gas', 'hydro', 'nuclear', 'oil', 'solar', 'wind',
                 'other_renewable']) s (stem),
         unnest(['consumption', 'electricity', 'production']) m (measure)
    WHERE measure != 'production' OR stem IN ('coal', 'gas', 'oil')
), files AS (
    SELECT file_name, names, list_filter(expected, lambda c: NOT list_contains(names, c)) AS missing
    FROM (SELECT file_name, list(text) AS names
          FROM $energy_csv_fields WHERE file_line = 1 GROUP BY 1),
         energy_columns
), lines AS $csv_wide_scan, line_counts AS (
    SELECT file_name, count(*) AS n, count(*) FILTER (status != 'ok') AS rejected
    FROM lines GROUP BY 1
), facts AS (
    SELECT file_name,
           max(figure) FILTER (name LIKE '%consumption') AS consumo,
           max(figure) FILTER (name LIKE '%production') AS producao,
           max(figure) FILTER (name LIKE '%electricity') AS geracao
    FROM (UNPIVOT lines ON COLUMNS('_(consumption|production|electricity)')
          INTO NAME name VALUE figure)
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
    GROUP BY file_name, file_line, split_part(name, '_', 1)
    HAVING consumo IS NOT NULL
)
SELECT file_name,
       if(list_has_all(names, ['iso_code', 'year'])
          AND len(list_filter(missing, lambda c: c LIKE '%consumption')) < 9,
          'loaded', 'refused') AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(n, 0) AS data_lines, coalesce(rejected, 0) AS rejected_lines,
       count(consumo) AS fact_rows, coalesce(sum(consumo), 0) AS total_consumo,
       coalesce(sum(producao), 0) AS total_producao, coalesce(sum(geracao), 0) AS total_geracao
FROM files LEFT JOIN line_counts USING (file_name) LEFT JOIN facts USING (file_name)
GROUP BY 1, 2, 3, 4, 5
