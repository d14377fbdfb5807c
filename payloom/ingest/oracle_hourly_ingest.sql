SELECT record_id,
       fields[1] AS ora_invoice_id,
       fields[2] AS ora_invoice_number,
       fields[3] AS ora_vendor_id,
       fields[4] AS ora_vendor_name,
       try_cast(fields[5] AS DATE) AS ora_invoice_date,
       try_cast(fields[6] AS DATE) AS ora_due_date,
       try_cast(fields[7] AS DECIMAL(18, 2)) AS ora_amount,
       fields[8] AS ora_currency,
       fields[9] AS ora_payment_terms,
       fields[10] AS ora_po_number,
       fields[11] AS ora_line_desc,
       fields[12] AS ora_gl_account,
       fields[13] AS ora_cost_center,
       fields[14] AS ora_status,
       try_cast(fields[15] AS TIMESTAMP) AS ora_created_at,
       fields[16] AS oracle_org_id,
       fields[17] AS oracle_source,
       arrived_at AS loaded_at
FROM ${judged_deliveries}
WHERE source_system = 'ORACLE' AND verdict = 'accepted'
