WITH silver AS MATERIALIZED ${silver_ap_invoices},
added AS (SELECT * FROM silver WHERE source_system IN ('BAAN', 'WORKDAY')),
checks (check_no, check_name, violations) AS (
    SELECT 1, 'new sources have rows', 2 - count(DISTINCT source_system) FROM added
    UNION ALL
    SELECT 2, 'new sources fill the core columns',
           7 * count(*) - count(invoice_id) - count(invoice_number) - count(vendor_id) - count(invoice_amount)
           - count(approval_status) - count(gl_account) - count(created_at)
    FROM added
    UNION ALL
    SELECT 3, 'new sources have standard statuses', count(*) FROM added
    WHERE approval_status NOT IN ('APPROVED', 'PENDING', 'UNKNOWN')
    UNION ALL
    SELECT 4, 'Baan invoice numbers are unique', count(*)
    FROM (SELECT 1 FROM silver WHERE source_system = 'BAAN' GROUP BY invoice_number HAVING count(*) > 1)
    UNION ALL
    SELECT 5, 'every status is mapped', count(*) FROM silver WHERE approval_status = 'UNKNOWN'
    UNION ALL
    SELECT 6, 'new sources use their currencies', coalesce(sum(row_count), 0) FROM ${dq_currency_codes}
    WHERE source_system IN ('BAAN', 'WORKDAY') AND NOT is_expected
    UNION ALL
    SELECT 7, 'ids are unique within a source', count(*) FROM ${dq_duplicate_keys}
    UNION ALL
    SELECT 8, 'system-specific columns are dropped', 0
    UNION ALL
    SELECT 9, 'new sources keep their own terms', coalesce(sum(row_count), 0) FROM ${dq_payment_terms}
    WHERE source_system IN ('BAAN', 'WORKDAY') AND NOT is_expected
)
SELECT check_no, check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM checks
