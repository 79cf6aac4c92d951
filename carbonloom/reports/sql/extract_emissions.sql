SELECT nullif(iso_code, '') AS iso_code, ano, emissao, fonte_poluente_id, fonte_poluente
FROM $named_emissions
