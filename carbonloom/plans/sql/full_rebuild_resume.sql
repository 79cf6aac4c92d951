WITH stg_regiao AS $build_regions, stg_paises AS $loaded_countries
SELECT regiao, ano, count(DISTINCT iso_code) AS countries, sum(measure) AS total_tables,
       sum(measure) AS total_documents
FROM $loaded_facts JOIN $country_regions USING (iso_code)
WHERE table_name = 'emissao_poluentes'
GROUP BY 1, 2
