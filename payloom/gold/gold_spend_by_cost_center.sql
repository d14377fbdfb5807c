SELECT *, sum(total_usd) OVER (
           PARTITION BY source_system, unified_cost_center, year(invoice_month) ORDER BY invoice_month
       ) AS year_to_date_usd
FROM (
    SELECT source_system, unified_cost_center, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) AS invoice_count,
           count(*) FILTER (unified_cost_center != cost_center) AS remapped_count,
           coalesce(sum(amount_usd), 0) AS total_usd
    FROM ${gold_ap_invoices}
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
