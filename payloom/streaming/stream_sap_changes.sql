SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       if(approval_status IN ('APPROVED', 'PENDING'), approval_status, 'UNKNOWN') AS approval_status,
       created_at, 'SAP' AS source_system, change_seq
FROM ${live_sap_changes}
