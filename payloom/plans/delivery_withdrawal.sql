WITH judged AS (
    SELECT *, source_system = 'WORKDAY'
              OR source_system = 'BAAN' AND loaded_at >= '2025-01-01' AND loaded_at < '2025-02-01' AS is_withdrawn
    FROM ${gold_history}
)
SELECT 'REMOVED' AS action, * EXCLUDE (place, is_withdrawn) FROM judged WHERE is_withdrawn AND place = 1
UNION ALL
SELECT 'RESTORED', * EXCLUDE (place, is_withdrawn) FROM judged WHERE NOT is_withdrawn
QUALIFY place > 1 AND place = min(place) OVER (PARTITION BY source_system, invoice_number)
