SELECT * EXCLUDE (faults), faults IS NULL AS accepted, faults
FROM (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN invoice_id IS NULL THEN 'null:' WHEN length(invoice_id) > 20 THEN 'long:' END || 'invoice_id',
        CASE WHEN invoice_number IS NULL THEN 'null:' WHEN length(invoice_number) > 30 THEN 'long:' END
            || 'invoice_number',
        CASE WHEN vendor_id IS NULL THEN 'null:' WHEN length(vendor_id) > 15 THEN 'long:' END || 'vendor_id',
        CASE WHEN vendor_name IS NULL THEN 'null:' WHEN length(vendor_name) > 100 THEN 'long:' END
            || 'vendor_name',
        CASE WHEN invoice_date IS NULL THEN 'null:invoice_date' END,
        CASE WHEN due_date IS NULL THEN 'null:due_date' END,
        CASE WHEN invoice_amount IS NULL THEN 'null:invoice_amount' END,
        CASE WHEN currency_code IS NULL THEN 'null:' WHEN length(currency_code) > 3 THEN 'long:' END
            || 'currency_code',
        CASE WHEN payment_terms IS NULL THEN 'null:' WHEN length(payment_terms) > 20 THEN 'long:' END
            || 'payment_terms',
        CASE WHEN length(po_number) > 20 THEN 'long:po_number' END,
        CASE WHEN length(line_description) > 200 THEN 'long:line_description' END,
        CASE WHEN gl_account IS NULL THEN 'null:' WHEN length(gl_account) > 20 THEN 'long:' END || 'gl_account',
        CASE WHEN cost_center IS NULL THEN 'null:' WHEN length(cost_center) > 20 THEN 'long:' END
            || 'cost_center',
        CASE WHEN created_at IS NULL THEN 'null:created_at' END), '') AS faults
    FROM ${silver_ap_invoices}
)
