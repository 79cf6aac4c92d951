SELECT * FROM $keyed_revisions
QUALIFY row_number() OVER (
    PARTITION BY iso_code, gas_id, fonte_poluente_id, ano
    ORDER BY published_at DESC, revision_id DESC) = 1
