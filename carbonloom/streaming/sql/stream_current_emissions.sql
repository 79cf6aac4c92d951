SELECT iso_code, gas_id, fonte_poluente_id, ano, emissao, emissao_cumulativa, revision_id,
       published_at
FROM $winning_revisions
WHERE NOT withdrawn
