SELECT source_system, approval_status,
       CASE WHEN due_date IS NULL THEN 'NO_DUE_DATE'
            WHEN DATE '2025-06-30' - due_date > 90 THEN 'OVER_90'
            WHEN DATE '2025-06-30' - due_date > 60 THEN 'DAYS_61_90'
            WHEN DATE '2025-06-30' - due_date > 30 THEN 'DAYS_31_60'
            WHEN DATE '2025-06-30' - due_date > 0 THEN 'DAYS_1_30'
            ELSE 'NOT_DUE'
       END AS age_bucket,
       count(*) AS invoice_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM ${gold_ap_invoices}
GROUP BY ALL
