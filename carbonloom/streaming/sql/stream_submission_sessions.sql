WITH pauses AS (
    SELECT *, published_at > INTERVAL 30 MINUTE + lag(published_at) OVER (
        PARTITION BY iso_code ORDER BY published_at) AS opens
    FROM $first_deliveries
    WHERE iso_code IS NOT NULL AND NOT late
)
SELECT iso_code, min(published_at) AS started_at, max(published_at) AS ended_at,
       count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals,
       min(ano) AS first_ano, max(ano) AS last_ano
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY iso_code ORDER BY published_at)
        AS submission
    FROM pauses
)
GROUP BY iso_code, submission
