WITH yearly AS (
    SELECT iso_code, gas_id, fonte_poluente_id, ano, max(emissao) AS emissao
    FROM stg_emissao_poluentes
    WHERE emissao IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT this.*, count(*)::INT AS neighbours, median(other.emissao) AS neighbour_median,
       this.emissao / neighbour_median AS ratio
FROM yearly this JOIN yearly other USING (iso_code, gas_id, fonte_poluente_id)
WHERE abs(other.ano - this.ano) BETWEEN 1 AND 3
GROUP BY 1, 2, 3, 4, 5
HAVING neighbours >= 3 AND neighbour_median > 0 AND this.emissao > 5 * neighbour_median
