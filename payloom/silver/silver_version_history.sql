WITH versions AS (
    SELECT *
    FROM ${ranked_history}
    QUALIFY place = min(place) OVER (PARTITION BY source_system, invoice_number ORDER BY loaded_at)
)
SELECT invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, due_date, invoice_amount,
       currency_code, payment_terms, po_number, line_description, gl_account, cost_center,
       approval_status, created_at, source_system, loaded_at AS valid_from,
       if(source_system = 'BAAN',
          lead(loaded_at) OVER (PARTITION BY source_system, invoice_number ORDER BY loaded_at), NULL) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
