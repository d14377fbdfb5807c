SELECT *, coalesce((code_format = 'OLD' AND invoice_month >= DATE '2025-01-01')
                   OR (code_format = 'NEW' AND invoice_month < DATE '2025-01-01'), false) AS out_of_period
FROM (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           CASE WHEN regexp_full_match(cost_center, 'BC-[0-9A-Z]{2}') THEN 'OLD'
                WHEN regexp_full_match(cost_center, 'BC-[0-9A-Z]{3}') THEN 'NEW'
                ELSE 'OTHER'
           END AS code_format,
           count(*) AS row_count, count(DISTINCT cost_center) AS code_count
    FROM ${silver_ap_invoices}
    WHERE source_system = 'BAAN'
    GROUP BY ALL
)
