SELECT as_of, iso_code, ano, count(*) AS facts, sum(emissao) AS total_emissao
FROM (
    SELECT *
    FROM $keyed_revisions
    JOIN unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01']::DATE[]) cutoffs (as_of)
        ON received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, iso_code, gas_id, fonte_poluente_id, ano
        ORDER BY published_at DESC, revision_id DESC) = 1
)
WHERE NOT withdrawn
GROUP BY 1, 2, 3
