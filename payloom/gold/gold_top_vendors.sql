SELECT source_system, invoice_quarter,
       row_number() OVER (period ORDER BY total_usd DESC, vendor_id)::INT AS vendor_rank,
       vendor_id, invoice_count, total_usd,
       total_usd::DOUBLE / nullif(sum(total_usd) OVER period, 0)::DOUBLE AS spend_share
FROM (
    SELECT source_system, date_trunc('quarter', invoice_date)::DATE AS invoice_quarter, vendor_id,
           count(*) AS invoice_count, sum(amount_usd) AS total_usd
    FROM ${gold_ap_invoices}
    WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY source_system, invoice_quarter)
QUALIFY vendor_rank <= 10
