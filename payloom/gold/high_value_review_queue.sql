SELECT source_system, invoice_id, invoice_number, vendor_id, vendor_name, invoice_date, invoice_amount,
       currency_code, approval_status, amount_usd, if(usd_rate IS NULL, 'NO_RATE', 'HIGH_VALUE') AS reason
FROM ${gold_ap_invoices}
WHERE amount_usd > 500000 OR (invoice_amount > 0 AND usd_rate IS NULL)
