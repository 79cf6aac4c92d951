SELECT revision_id, iso_code, gas_id, fonte_poluente_id, ano, row_number() OVER fact AS version,
       emissao, published_at AS valid_from, lead(published_at) OVER fact AS valid_to,
       valid_to IS NULL AS is_current
FROM $keyed_revisions
WINDOW fact AS (
    PARTITION BY iso_code, gas_id, fonte_poluente_id, ano ORDER BY published_at, revision_id)
QUALIFY NOT withdrawn
