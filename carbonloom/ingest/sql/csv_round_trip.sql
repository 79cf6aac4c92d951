SELECT 'raw_co2' AS table_name, line_no, nullif(iso_code, '') AS code, nullif(country, '') AS name,
       year AS ano, if(isnan(gdp), NULL, gdp) AS gdp
FROM raw_co2
UNION ALL
SELECT 'raw_regions', line_no, nullif(country_code, ''), nullif(country_name, ''), survey_year, NULL
FROM raw_regions
