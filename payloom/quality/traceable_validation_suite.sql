WITH silver AS MATERIALIZED ${silver_ap_invoices_traceable},
checks (check_no, check_name, violations) AS (
    SELECT 1, 'Baan invoice numbers are unique', count(*)
    FROM (SELECT 1 FROM silver WHERE source_system = 'BAAN' GROUP BY invoice_number HAVING count(*) > 1)
    UNION ALL
    SELECT 2, 'all sources have rows', 4 - count(DISTINCT source_system) FROM silver
    UNION ALL
    SELECT 3, 'statuses are standard', count(DISTINCT approval_status) FROM silver
    WHERE approval_status NOT IN ('APPROVED', 'PENDING')
    UNION ALL
    SELECT 4, 'no mapped status stays raw', count(*) FROM silver
    WHERE approval_status IN ('VALIDATED', 'POSTED', 'In Review', 'Approved')
    UNION ALL
    SELECT 5, 'currencies are known', count(*) FROM (SELECT DISTINCT currency_code FROM silver)
    WHERE currency_code IS NULL OR currency_code NOT IN ('EUR', 'GBP', 'USD')
    UNION ALL
    SELECT 6, 'rows have an id and a source', count(*) - count(invoice_id || source_system) FROM silver
)
SELECT *, violations = 0 AS passed FROM checks
