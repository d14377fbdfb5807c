-- Every Bronze row under the Silver column names, with its status raw.
SELECT sap_invoice_id AS invoice_id, sap_invoice_number AS invoice_number, sap_vendor_id AS vendor_id,
       sap_vendor_name AS vendor_name, sap_invoice_date AS invoice_date, sap_due_date AS due_date,
       sap_amount AS invoice_amount, sap_currency AS currency_code, sap_payment_terms AS payment_terms,
       sap_po_number AS po_number, sap_line_desc AS line_description, sap_gl_account AS gl_account,
       sap_cost_center AS cost_center, sap_status AS approval_status, sap_created_at AS created_at,
       source_system, sap_company_code AS source_identifier, sap_document_type AS document_kind, loaded_at
FROM (
    -- The tables list their columns in the same order.
    SELECT *, 'SAP' AS source_system FROM bronze_sap_ap_invoices
    UNION ALL SELECT *, 'ORACLE' FROM bronze_oracle_ap_invoices
    UNION ALL SELECT * EXCLUDE (loaded_at), NULL, loaded_at, 'BAAN' FROM bronze_baan_ap_invoices
    UNION ALL SELECT * EXCLUDE (loaded_at), NULL, loaded_at, 'WORKDAY' FROM bronze_workday_ap_invoices
)
