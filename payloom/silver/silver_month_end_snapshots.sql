WITH history AS ${ranked_history},
months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS snapshot_month FROM history),
snapshots AS (
    SELECT *
    FROM months JOIN history ON loaded_at < snapshot_month + INTERVAL 1 MONTH
    QUALIFY place = min(place) OVER (PARTITION BY snapshot_month, source_system, invoice_number)
)
SELECT snapshot_month, source_system, currency_code, approval_status,
       count(*) AS row_count, coalesce(sum(invoice_amount), 0) AS total_amount
FROM snapshots
GROUP BY ALL
