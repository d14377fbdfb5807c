SELECT *, regexp_replace(lower(vendor_name), '[^\p{L}0-9]', '', 'g') AS name_key FROM ${silver_ap_invoices}
