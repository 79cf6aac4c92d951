WITH factors AS (
    SELECT iso_code, pais, ano, total_emissao AS emitted, ln(populacao) AS people,
           ln(pib / populacao) AS income, ln(total_consumo / pib) AS energy,
           ln(emissao_per_consumo) AS carbon
    FROM $emission_intensities
    WHERE total_emissao > 0 AND total_consumo > 0 AND pib > 0 AND populacao > 0
)
SELECT * EXCLUDE (weight) FROM (
    SELECT iso_code, a.pais, b.emitted - a.emitted AS change,
           if(change = 0, a.emitted, change / (ln(b.emitted) - ln(a.emitted))) AS weight,
           weight * (b.people - a.people) AS population_effect,
           weight * (b.income - a.income) AS income_effect,
           weight * (b.energy - a.energy) AS energy_intensity_effect,
           weight * (b.carbon - a.carbon) AS carbon_intensity_effect
    FROM factors a JOIN factors b USING (iso_code)
    WHERE a.ano = 2010 AND b.ano = 2020
)
