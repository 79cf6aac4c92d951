SELECT * FROM stg_emissao_poluentes ORDER BY ALL NULLS LAST LIMIT 10
