SELECT iso_code[:4] AS iso_code, coalesce(region_code[:4], 'WLD') AS regiao_code,
       country[:50] AS nome
FROM (
    SELECT * FROM $wide_lines
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso_code[:4] ORDER BY file_no, line_no) = 1
) LEFT JOIN $first_lookup_lines ON country_code = iso_code
