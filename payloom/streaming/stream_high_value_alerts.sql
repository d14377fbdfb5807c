SELECT source_system, invoice_number, min(loaded_at) AS first_loaded_at,
       max(amount_usd) AS max_amount_usd, count(*) AS high_rows
FROM ${converted_history}
WHERE amount_usd > 500000
GROUP BY ALL
