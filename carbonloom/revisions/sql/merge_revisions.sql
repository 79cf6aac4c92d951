SELECT *, NULL::BIGINT AS revision_id
FROM stg_emissao_poluentes
ANTI JOIN $keyed_revisions USING (iso_code, gas_id, fonte_poluente_id, ano)
WHERE iso_code IS NOT NULL AND gas_id + fonte_poluente_id + ano IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY iso_code, gas_id, fonte_poluente_id, ano
    ORDER BY emissao DESC NULLS LAST, emissao_cumulativa DESC NULLS LAST) = 1
UNION ALL
SELECT * EXCLUDE (published_at) FROM $stream_current_emissions
