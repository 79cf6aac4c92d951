WITH undisputed AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_emissao_poluentes)
    QUALIFY count(*) OVER (PARTITION BY iso_code, gas_id, fonte_poluente_id, ano) = 1
)
SELECT this.*, earlier.emissao_cumulativa AS previous_cumulativa,
       this.emissao_cumulativa - earlier.emissao_cumulativa - this.emissao AS discrepancy
FROM undisputed this JOIN undisputed earlier USING (iso_code, gas_id, fonte_poluente_id)
WHERE earlier.ano = this.ano - 1 AND abs(discrepancy) > 0.01
