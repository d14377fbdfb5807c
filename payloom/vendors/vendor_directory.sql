SELECT source_system, vendor_id,
       first(vendor_name ORDER BY created_at DESC NULLS LAST, vendor_name DESC) FILTER (vendor_name IS NOT NULL)
           AS current_name,
       count(DISTINCT vendor_name) AS name_count, count(*) AS invoice_count,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM ${silver_ap_invoices}
WHERE vendor_id IS NOT NULL
GROUP BY source_system, vendor_id
