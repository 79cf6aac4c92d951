WITH years AS $emission_yearly_change, runs AS (
    SELECT iso_code, count(*) AS falls, max(ano) AS decline_end_ano
    FROM (
        SELECT iso_code, ano, ano - row_number() OVER (PARTITION BY iso_code ORDER BY ano) AS run
        FROM years WHERE change < 0
    )
    GROUP BY iso_code, run
    QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY falls DESC, decline_end_ano DESC) = 1
)
SELECT iso_code, first(ano ORDER BY total_emissao DESC, ano) AS peak_ano,
       max(total_emissao) AS peak_emissao, max(ano) AS last_ano,
       arg_max(total_emissao, ano) AS last_emissao,
       coalesce(falls, 0)::INT AS longest_decline, decline_end_ano
FROM years LEFT JOIN runs USING (iso_code)
GROUP BY iso_code, falls, decline_end_ano
