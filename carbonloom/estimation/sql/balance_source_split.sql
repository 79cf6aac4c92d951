WITH RECURSIVE fitted AS (
    SELECT iso_code, fonte_poluente_id,
           sum(emissao) FILTER (ano = 2010) AS emissao_2010,
           sum(emissao) FILTER (ano = 2020) AS emissao_2020,
           emissao_2010 AS estimate_2020, 0 AS scalings
    FROM stg_emissao_poluentes
    WHERE iso_code IS NOT NULL AND gas_id = 1 AND fonte_poluente_id BETWEEN 1 AND 6 AND emissao > 0
    GROUP BY 1, 2
    HAVING emissao_2010 + emissao_2020 IS NOT NULL
    UNION ALL
    SELECT iso_code, fonte_poluente_id, emissao_2010, emissao_2020,
           estimate_2020 * sum(emissao_2020) OVER margin / sum(estimate_2020) OVER margin,
           scalings + 1
    FROM fitted
    WHERE scalings < 40
    WINDOW margin AS (PARTITION BY if(scalings % 2 = 0, iso_code, fonte_poluente_id::VARCHAR))
)
SELECT * EXCLUDE (scalings) FROM fitted WHERE scalings = 40
