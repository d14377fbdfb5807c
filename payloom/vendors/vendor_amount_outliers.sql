SELECT source_system, invoice_id, invoice_number, vendor_id, currency_code, invoice_amount,
       quantile_disc(invoice_amount, 0.5) OVER vendor AS median_amount, count(*) OVER vendor AS group_size
FROM ${silver_ap_invoices}
WHERE invoice_amount > 0 AND vendor_id IS NOT NULL AND currency_code IS NOT NULL
WINDOW vendor AS (PARTITION BY source_system, vendor_id, currency_code)
QUALIFY group_size >= 10 AND invoice_amount > 20 * median_amount::DECIMAL(30, 2)
