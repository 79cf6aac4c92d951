WITH heads AS (
    SELECT _id, nome, coalesce(regiao.regiao_code, 'WLD') AS code, regiao.nome AS region_name
    FROM country_docs
), elements (table_name, iso_code, place, fonte_id, ano, valor) AS (
    SELECT 'emissao_poluentes', _id, place,
           list_position(['Cement', 'Coal', 'Oil', 'Gas', 'Flaring', 'Other Industry',
                          'Land Use Change'], e.fonte_poluente), e.ano, e.emissao
    FROM (SELECT _id, unnest(emissoes) e, generate_subscripts(emissoes, 1) place FROM country_docs)
    UNION ALL
    SELECT 'atividades_energia', _id, place,
           list_position(['Biofuel', 'Coal', 'Gas', 'Hydro', 'Nuclear', 'Oil', 'Solar', 'Wind',
                          'Other Renewables'], e.fonte_energia), e.ano, e.consumo
    FROM (SELECT _id, unnest(energia) e, generate_subscripts(energia, 1) place FROM country_docs)
    UNION ALL
    SELECT 'indicadores_economicos', _id, place, NULL, e.ano, e.pib
    FROM (SELECT _id, unnest(pib) e, generate_subscripts(pib, 1) place FROM country_docs)
)
SELECT 'paises' AS table_name, _id AS iso_code, code AS regiao_code, nome,
       NULL::BIGINT AS fonte_id, NULL::INT AS ano, NULL::DOUBLE AS valor
FROM heads
UNION ALL
SELECT 'regiao', NULL, code, coalesce(min(region_name), 'World'), NULL, NULL, NULL
FROM heads GROUP BY code
UNION ALL
SELECT table_name, iso_code, NULL, NULL, fonte_id, ano, valor
FROM elements
WHERE ano IS NOT NULL AND (fonte_id > 0 OR table_name = 'indicadores_economicos')
QUALIFY row_number() OVER (PARTITION BY table_name, iso_code, fonte_id, ano ORDER BY place) = 1
