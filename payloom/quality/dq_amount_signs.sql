SELECT *, CASE source_system WHEN 'WORKDAY' THEN zero_rows + negative_rows WHEN 'BAAN' THEN zero_rows ELSE 0 END
           AS violations
FROM (
    SELECT source_system, currency_code,
           count(*) FILTER (invoice_amount > 0) AS positive_rows,
           count(*) FILTER (invoice_amount = 0) AS zero_rows,
           count(*) FILTER (invoice_amount < 0) AS negative_rows,
           count(*) - count(invoice_amount) AS null_rows,
           coalesce(sum(invoice_amount) FILTER (invoice_amount < 0), 0) AS negative_total
    FROM ${silver_ap_invoices}
    GROUP BY ALL
)
