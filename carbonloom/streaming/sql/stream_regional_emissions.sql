SELECT regiao, ano, count(*) AS facts, sum(emissao) AS total_emissao
FROM $stream_current_emissions JOIN $country_regions USING (iso_code)
GROUP BY 1, 2
