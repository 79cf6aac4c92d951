SELECT iso_code, ano, measure,
       arg_min(figure, line_no) FILTER (file_no = 1) AS co2_value,
       arg_min(figure, line_no) FILTER (file_no = 2) AS energy_value,
       energy_value - co2_value AS difference
FROM (UNPIVOT $wide_lines ON gdp, population INTO NAME measure VALUE figure)
WHERE ano IS NOT NULL
GROUP BY 1, 2, 3
HAVING co2_value != energy_value
