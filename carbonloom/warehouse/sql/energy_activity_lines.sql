SELECT * REPLACE (if(isnan(producao), NULL, producao) AS producao,
                  if(isnan(geracao), NULL, geracao) AS geracao)
FROM (
    SELECT line_no, iso_code, unnest(range(1, 10)) AS fonte_energia_id, year AS ano,
           unnest([NULL, coal_production, gas_production, NULL, NULL, oil_production]) AS producao,
           unnest([biofuel_electricity, coal_electricity, gas_electricity, hydro_electricity,
                   nuclear_electricity, oil_electricity, solar_electricity, wind_electricity,
                   other_renewable_electricity]) AS geracao,
           unnest([biofuel_consumption, coal_consumption, gas_consumption, hydro_consumption,
                   nuclear_consumption, oil_consumption, solar_consumption, wind_consumption,
                   other_renewable_consumption]) AS consumo
    FROM raw_energy
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
)
WHERE isfinite(consumo)
