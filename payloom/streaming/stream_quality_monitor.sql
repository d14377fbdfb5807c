SELECT source_system, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (approval_status = 'UNKNOWN') AS unknown_status_rows,
       count(*) - count(invoice_id || invoice_number || vendor_id || vendor_name || invoice_date || due_date
                        || invoice_amount || currency_code || payment_terms || gl_account || cost_center
                        || raw_status || created_at) AS incomplete_rows,
       count(*) - count(*) FILTER (currency_code IN ('EUR', 'GBP')
                                   OR (currency_code = 'USD' AND source_system != 'BAAN')) AS odd_currency_rows,
       count(*) FILTER (loaded_at > created_at + INTERVAL 48 HOUR) AS late_rows
FROM ${ranked_history}
GROUP BY source_system, load_date
