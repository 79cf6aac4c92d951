WITH winners AS (
    SELECT iso_code AS _id, ano, emissao AS new_emissao, withdrawn,
           ['Cement', 'Coal', 'Oil', 'Gas', 'Flaring', 'Other Industry',
            'Land Use Change'][fonte_poluente_id] AS fonte_poluente
    FROM $winning_revisions
    WHERE gas_id = 1 AND fonte_poluente_id BETWEEN 1 AND 7
), fates AS (
    SELECT _id, if(withdrawn IS NULL, 'kept', 'removed') AS fate, emissao
    FROM $emission_elements LEFT JOIN winners USING (_id, ano, fonte_poluente)
    UNION ALL
    SELECT _id, 'added', new_emissao FROM winners WHERE NOT withdrawn
)
SELECT _id,
       count(*) FILTER (fate != 'added')::INT AS n_before,
       count(*) FILTER (fate = 'removed')::INT AS n_removed,
       count(*) FILTER (fate = 'added')::INT AS n_added,
       count(*) FILTER (fate != 'removed')::INT AS n_after,
       coalesce(sum(emissao) FILTER (fate != 'removed'), 0) AS total_emissao
FROM country_docs LEFT JOIN fates USING (_id)
GROUP BY _id
