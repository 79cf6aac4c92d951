SELECT iso_code, stg_paises.nome AS pais, stg_regiao.nome AS regiao
FROM stg_paises JOIN stg_regiao USING (regiao_code)
