SELECT *, 100 * high_value_count > invoice_count AS alert
FROM (
    SELECT source_system, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) AS invoice_count,
           count(*) FILTER (amount_usd > 500000) AS high_value_count,
           count(*) - count(amount_usd) AS unconverted_count
    FROM ${gold_ap_invoices}
    GROUP BY ALL
)
