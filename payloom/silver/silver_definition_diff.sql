SELECT source_system, invoice_id, invoice_number, source_identifier, invoice_amount, currency_code,
       raw_status, approval_status AS standard_status, traceable_status
FROM ${ranked_history}
WHERE place = 1 AND approval_status IS DISTINCT FROM traceable_status
