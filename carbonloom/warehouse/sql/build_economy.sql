SELECT DISTINCT iso_code, ano, gdp AS pib
FROM $wide_lines
WHERE ano IS NOT NULL AND gdp IS NOT NULL
