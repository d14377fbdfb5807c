SELECT record_id,
       fields[1] AS wd_invoice_id,
       fields[2] AS wd_invoice_num,
       fields[3] AS wd_supplier_id,
       fields[4] AS wd_supplier_name,
       try_cast(fields[5] AS DATE) AS wd_invoice_date,
       try_cast(fields[6] AS DATE) AS wd_due_date,
       try_cast(fields[7] AS DECIMAL(18, 2)) AS wd_amount,
       fields[8] AS wd_currency,
       fields[9] AS wd_pay_terms,
       fields[10] AS wd_po_number,
       fields[11] AS wd_memo,
       fields[12] AS wd_ledger_account,
       fields[13] AS wd_cost_center,
       fields[14] AS wd_approval_status,
       try_cast(fields[15] AS TIMESTAMP) AS wd_created_date,
       fields[16] AS wd_tenant_id,
       greatest(arrived_at, TIMESTAMP '2025-07-15') AS loaded_at,
       arrived_at < TIMESTAMP '2025-07-15' AS was_held
FROM ${judged_deliveries}
WHERE source_system = 'WORKDAY' AND verdict = 'accepted'
