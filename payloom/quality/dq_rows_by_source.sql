SELECT source_system, count(approval_status) AS row_count, count(approval_status) > 0 AS passed
FROM ${source_systems} LEFT JOIN ${silver_ap_invoices} USING (source_system)
GROUP BY source_system
