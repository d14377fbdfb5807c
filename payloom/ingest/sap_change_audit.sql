WITH last_loaded AS (
    SELECT * FROM ${bronze_history} WHERE source_system = 'SAP'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY loaded_at DESC, invoice_number DESC, vendor_id DESC, vendor_name DESC, invoice_date DESC,
                 due_date DESC, invoice_amount DESC, currency_code DESC, payment_terms DESC, po_number DESC,
                 line_description DESC, gl_account DESC, cost_center DESC, approval_status DESC, created_at DESC,
                 source_identifier DESC, document_kind DESC) = 1
), versions AS (
    SELECT DISTINCT * FROM sap_change_feed
    UNION ALL BY NAME
    SELECT *, 'loaded' AS change_type, source_identifier AS sap_company_code, document_kind AS sap_document_type
    FROM last_loaded
), texts AS (
    SELECT * REPLACE (invoice_date::VARCHAR AS invoice_date, due_date::VARCHAR AS due_date,
                      invoice_amount::VARCHAR AS invoice_amount,
                      strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at),
           coalesce(approval_status = 'APPROVED', false) AS is_approved
    FROM versions
)
SELECT change_seq, invoice_id, changed_at, field_name, lag(new_value) OVER earlier AS old_value, new_value,
       lag(is_approved) OVER earlier AS after_approval
FROM texts UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (
    invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount, currency_code, payment_terms,
    po_number, line_description, gl_account, cost_center, approval_status, created_at, sap_company_code,
    sap_document_type))
WINDOW earlier AS (PARTITION BY invoice_id, field_name ORDER BY change_seq NULLS FIRST)
QUALIFY change_type != 'D' AND lag(change_type) OVER earlier != 'D' AND old_value IS DISTINCT FROM new_value
