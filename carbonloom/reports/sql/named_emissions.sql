SELECT *,
       ['Cement', 'Coal', 'Oil', 'Gas', 'Flaring', 'Other Industry',
        'Land Use Change'][fonte_poluente_id] AS fonte_poluente
FROM stg_emissao_poluentes
WHERE fonte_poluente_id BETWEEN 1 AND 7
