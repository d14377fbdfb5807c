SELECT source_system, invoice_month, load_month,
       date_diff('month', invoice_month, load_month)::INT AS months_late,
       count(*) AS invoice_count, coalesce(sum(amount_usd), 0) AS total_usd
FROM (
    SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month,
           date_trunc('month', min(loaded_at) OVER (PARTITION BY source_system, invoice_number))::DATE
               AS load_month
    FROM ${converted_history}
)
WHERE place = 1 AND invoice_number IS NOT NULL AND load_month > invoice_month
GROUP BY ALL
