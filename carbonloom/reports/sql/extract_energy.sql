SELECT nullif(iso_code, '') AS iso_code, ano, consumo, fonte_energia_id, fonte_energia
FROM $named_energy
