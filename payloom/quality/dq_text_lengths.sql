SELECT source_system, column_name, length_limit, max(length(text))::INT AS max_length,
       count(*) FILTER (length(text) > length_limit) AS too_long
FROM (
    SELECT source_system,
           unnest(['invoice_id', 'invoice_number', 'vendor_id', 'vendor_name', 'currency_code', 'payment_terms',
                   'po_number', 'line_description', 'gl_account', 'cost_center', 'approval_status']) AS column_name,
           unnest([invoice_id, invoice_number, vendor_id, vendor_name, currency_code, payment_terms,
                   po_number, line_description, gl_account, cost_center, approval_status]) AS text,
           unnest([20, 30, 15, 100, 3, 20, 20, 200, 20, 20, 20]) AS length_limit
    FROM ${silver_ap_invoices_traceable}
)
GROUP BY source_system, column_name, length_limit
