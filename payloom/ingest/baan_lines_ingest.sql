SELECT file_name, line_no,
       fields[1] AS ban_invoice_id,
       fields[2] AS ban_invoice_ref,
       fields[3] AS ban_vendor_code,
       fields[4] AS ban_vendor_desc,
       try_cast(fields[5] AS DATE) AS ban_inv_date,
       try_cast(fields[6] AS DATE) AS ban_pay_date,
       try_cast(fields[7] AS DECIMAL(18, 2)) AS ban_amount,
       fields[8] AS ban_curr,
       fields[9] AS ban_pay_terms,
       fields[10] AS ban_po_ref,
       fields[11] AS ban_line_desc,
       fields[12] AS ban_gl_code,
       fields[13] AS ban_cost_ctr,
       fields[14] AS ban_status,
       try_cast(fields[15] AS TIMESTAMP) AS ban_created,
       fields[16] AS ban_company,
       arrived_at AS loaded_at
FROM ${judged_deliveries}
WHERE source_system = 'BAAN' AND verdict = 'accepted'
