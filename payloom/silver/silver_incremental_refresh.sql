SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       approval_status, created_at, source_system,
       CASE WHEN loaded_at < TIMESTAMP '2025-04-01' THEN 0
            WHEN loaded_at < TIMESTAMP '2025-05-01' THEN 1
            WHEN loaded_at < TIMESTAMP '2025-06-01' THEN 2
            ELSE 3
       END AS refresh_no
FROM ${ranked_history}
WHERE place = 1
