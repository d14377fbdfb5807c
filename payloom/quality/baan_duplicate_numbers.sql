SELECT ban_invoice_ref AS invoice_number, count(*) AS row_count,
       count(DISTINCT ban_invoice_id) AS id_count,
       count(DISTINCT ban_vendor_code) AS vendor_count,
       count(DISTINCT ban_vendor_code) > 1 AS cross_vendor,
       coalesce(bool_or(ban_amount > 0) AND bool_or(ban_amount < 0), false) AS mixed_sign,
       min(ban_created) AS first_created, max(ban_created) AS last_created
FROM bronze_baan_ap_invoices
GROUP BY ban_invoice_ref
HAVING row_count > 1
