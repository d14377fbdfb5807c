SELECT source_system, approval_status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_system) AS share,
       coalesce(approval_status IN ('APPROVED', 'PENDING'), false) AS is_standard
FROM ${silver_ap_invoices_traceable}
GROUP BY source_system, approval_status
