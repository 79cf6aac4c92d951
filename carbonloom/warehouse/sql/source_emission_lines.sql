SELECT * FROM (
    SELECT line_no, iso_code, 1::BIGINT AS gas_id, unnest(range(1, 8)) AS fonte_poluente_id,
           year AS ano,
           unnest([cement_co2, coal_co2, oil_co2, gas_co2, flaring_co2, other_industry_co2,
                   co2_including_luc]) AS emissao,
           unnest([cumulative_cement_co2, cumulative_coal_co2, cumulative_oil_co2,
                   cumulative_gas_co2, cumulative_flaring_co2, cumulative_other_co2,
                   cumulative_co2_including_luc]) AS emissao_cumulativa
    FROM raw_co2
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
)
WHERE isfinite(emissao) AND isfinite(emissao_cumulativa)
