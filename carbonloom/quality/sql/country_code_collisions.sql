SELECT iso_code, cut_code, codes_in_group, count(*) AS line_count, bool_or(place = 1) AS wins
FROM (
    SELECT iso_code, iso_code[:4] AS cut_code,
           count(DISTINCT iso_code) OVER (PARTITION BY cut_code) AS codes_in_group,
           row_number() OVER (PARTITION BY cut_code ORDER BY file_no, line_no) AS place
    FROM $wide_lines
    WHERE country IS NOT NULL
)
WHERE codes_in_group > 1
GROUP BY 1, 2, 3
