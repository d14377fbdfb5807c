SELECT invoice_id, source_system, count(*) AS row_count, count(DISTINCT silver) AS distinct_rows
FROM ${silver_ap_invoices} AS silver
GROUP BY invoice_id, source_system
HAVING row_count > 1
