SELECT *,
       ['Biofuel', 'Coal', 'Gas', 'Hydro', 'Nuclear', 'Oil', 'Solar', 'Wind',
        'Other Renewables'][fonte_energia_id] AS fonte_energia
FROM stg_atividades_energia
WHERE fonte_energia_id BETWEEN 1 AND 9
