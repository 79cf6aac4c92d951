SELECT iso_code, nome AS country, ano AS year,
       sum(emissao) FILTER (fonte_poluente_id = 1) AS cement_co2,
       sum(emissao) FILTER (fonte_poluente_id = 2) AS coal_co2,
       sum(emissao) FILTER (fonte_poluente_id = 3) AS oil_co2,
       sum(emissao) FILTER (fonte_poluente_id = 4) AS gas_co2,
       sum(emissao) FILTER (fonte_poluente_id = 5) AS flaring_co2,
       sum(emissao) FILTER (fonte_poluente_id = 6) AS other_industry_co2,
       sum(emissao) FILTER (fonte_poluente_id = 7) AS co2_including_luc
FROM $named_emissions LEFT JOIN stg_paises USING (iso_code)
WHERE gas_id = 1 AND iso_code IS NOT NULL AND ano IS NOT NULL
GROUP BY 1, 2, 3
