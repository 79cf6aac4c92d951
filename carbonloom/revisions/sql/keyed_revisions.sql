SELECT DISTINCT * FROM emission_revisions
WHERE iso_code IS NOT NULL AND gas_id + fonte_poluente_id + ano IS NOT NULL
