SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, account_code, account_name,
       count(*) AS invoice_count,
       count(DISTINCT source_system) AS source_count,
       count(*) - count(amount_usd) AS unconverted_count,
       coalesce(sum(amount_usd), 0) AS total_usd,
       coalesce(sum(amount_usd) FILTER (approval_status = 'APPROVED'), 0) AS approved_usd
FROM ${gold_ap_invoices}
GROUP BY ALL
