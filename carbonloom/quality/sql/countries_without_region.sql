SELECT iso_code, first(country ORDER BY file_no, line_no) AS nome,
       if(country_code IS NULL, 'not_listed', 'null_region') AS reason
FROM $wide_lines LEFT JOIN $first_lookup_lines ON country_code = iso_code
WHERE country IS NOT NULL AND region_code IS NULL
GROUP BY 1, 3
