WITH stg_regiao AS $build_regions, stg_paises AS $build_countries
SELECT * EXCLUDE (whole), if(whole > 0, mudanca_temp / whole, NULL) AS share
FROM (
    SELECT regiao, ano, ['CO2', 'Methane', 'Nitrous Oxide'][gas_id] AS gas,
           count(DISTINCT iso_code) AS countries, sum(mudanca_temp) AS mudanca_temp,
           sum(sum(mudanca_temp)) OVER (PARTITION BY ano, gas_id) AS whole
    FROM $build_temperature_change JOIN $country_regions USING (iso_code)
    GROUP BY regiao, ano, gas_id
)
