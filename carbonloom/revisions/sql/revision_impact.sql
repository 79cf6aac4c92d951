WITH first_figures AS (
    SELECT iso_code, gas_id, fonte_poluente_id, ano, arg_min(emissao, version) AS original
    FROM $revision_history
    WHERE emissao IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (base) FROM (
    SELECT fonte_poluente_id, ano, count(*) AS facts, count(*) - count(revision_id) AS withdrawn,
           count(*) FILTER (emissao != original) AS changed,
           nullif(sum(abs(original)) FILTER (emissao IS NOT NULL), 0) AS base,
           100 * sum(emissao - original) / base AS net_change_pct,
           100 * sum(abs(emissao - original)) / base AS absolute_change_pct
    FROM first_figures
    LEFT JOIN $stream_current_emissions USING (iso_code, gas_id, fonte_poluente_id, ano)
    GROUP BY 1, 2
)
