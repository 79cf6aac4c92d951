WITH emitted AS (
    SELECT iso_code, ano, fonte_poluente AS fuel, max(emissao) AS emissao
    FROM $named_emissions WHERE gas_id = 1 GROUP BY ALL
), consumed AS (
    SELECT iso_code, ano, fonte_energia AS fuel, max(consumo) AS consumo
    FROM $named_energy GROUP BY ALL
), factors AS (
    SELECT iso_code, ano, fuel, emissao, consumo, if(consumo > 0, emissao / consumo, NULL) AS factor
    FROM emitted FULL JOIN consumed USING (iso_code, ano, fuel)
    WHERE iso_code IS NOT NULL AND ano IS NOT NULL AND fuel IN ('Coal', 'Oil', 'Gas')
      AND coalesce(emissao, consumo) IS NOT NULL
)
SELECT *, CASE WHEN emissao IS NULL THEN 'no_emission' WHEN factor IS NULL THEN 'no_consumption'
               WHEN factor < median_factor / 2 OR factor > median_factor * 2 THEN 'implausible'
               ELSE 'ok' END AS status
FROM (SELECT *, median(factor) OVER (PARTITION BY fuel, ano) AS median_factor FROM factors)
