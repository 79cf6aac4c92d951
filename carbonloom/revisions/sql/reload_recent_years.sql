WITH recent AS (SELECT iso_code, ano, emissao FROM $source_emission_lines WHERE ano >= 2020)
SELECT ano, reloaded, count(*) AS row_count, count(DISTINCT iso_code) AS countries,
       sum(emissao) AS total_emissao
FROM (
    SELECT *, true AS reloaded FROM recent
    UNION ALL
    SELECT iso_code, ano, emissao, false FROM stg_emissao_poluentes ANTI JOIN recent USING (ano)
)
GROUP BY 1, 2
