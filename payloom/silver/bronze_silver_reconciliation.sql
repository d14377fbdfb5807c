SELECT source_system, currency_code,
       count(*) AS bronze_rows,
       count(*) FILTER (place = 1) AS silver_rows,
       count(*) FILTER (place > 1) AS dropped_rows,
       coalesce(sum(invoice_amount), 0) AS bronze_amount,
       coalesce(sum(invoice_amount) FILTER (place = 1), 0) AS silver_amount,
       coalesce(sum(invoice_amount) FILTER (place > 1), 0) AS dropped_amount
FROM ${ranked_history}
GROUP BY ALL
