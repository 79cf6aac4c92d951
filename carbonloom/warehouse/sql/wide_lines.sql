-- The shared columns of both wide files; file_no orders the files.
SELECT file_no, line_no, iso_code, country, year AS ano,
       if(isnan(population), NULL, population) AS population, if(isnan(gdp), NULL, gdp) AS gdp
FROM (SELECT 1 AS file_no, * FROM raw_co2 UNION ALL BY NAME SELECT 2 AS file_no, * FROM raw_energy)
WHERE iso_code IS NOT NULL
