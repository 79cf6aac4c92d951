SELECT published_at::DATE AS published_day, fonte_poluente_id,
       count(*) FILTER (NOT late) AS revisions, count(*) FILTER (late) AS late_revisions,
       count(*) FILTER (withdrawn AND NOT late) AS withdrawals,
       coalesce(sum(emissao) FILTER (NOT withdrawn AND NOT late), 0) AS total_emissao
FROM $first_deliveries
GROUP BY 1, 2
