SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       traceable_status AS approval_status, created_at, source_system, source_identifier
FROM ${ranked_history}
WHERE place = 1
