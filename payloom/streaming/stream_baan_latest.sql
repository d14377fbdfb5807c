SELECT silver.*, rows_seen
FROM ${silver_ap_invoices} AS silver
JOIN (SELECT ban_invoice_ref, count(*) AS rows_seen FROM bronze_baan_ap_invoices GROUP BY ALL)
  ON invoice_number IS NOT DISTINCT FROM ban_invoice_ref
WHERE source_system = 'BAAN'
