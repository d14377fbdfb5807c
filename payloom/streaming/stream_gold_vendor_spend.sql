SELECT source_system, vendor_id, count(*) AS invoice_count, coalesce(sum(amount_usd), 0) AS total_usd,
       coalesce(sum(amount_usd) FILTER (approval_status = 'PENDING'), 0) AS pending_usd
FROM ${gold_ap_invoices}
GROUP BY ALL
