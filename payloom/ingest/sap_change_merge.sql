SELECT * FROM bronze_sap_ap_invoices ANTI JOIN sap_change_feed ON sap_invoice_id = invoice_id
UNION ALL
SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       approval_status, created_at, sap_company_code, sap_document_type, arrived_at
FROM ${live_sap_changes}
