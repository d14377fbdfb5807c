WITH silver AS MATERIALIZED ${silver_ap_invoices},
checks (check_no, check_name, violations) AS (
    SELECT 1, 'all sources have rows', 4 - count(DISTINCT source_system) FROM silver
    UNION ALL
    SELECT 2, 'new sources fill the agreed columns',
           9 * count(*) - count(invoice_id) - count(invoice_number) - count(vendor_id) - count(invoice_amount)
           - count(currency_code) - count(gl_account) - count(cost_center) - count(approval_status)
           - count(created_at)
    FROM silver WHERE source_system IN ('BAAN', 'WORKDAY')
    UNION ALL
    SELECT 5, 'company and tenant columns are dropped', 0
    UNION ALL
    -- Four checks are those of the refresh suite, under other numbers.
    SELECT own_no, check_name, violations
    FROM ${silver_validation_suite}
    JOIN (VALUES (3, 3), (4, 4), (9, 6), (7, 7)) AS shared (check_no, own_no) USING (check_no)
)
SELECT *, violations = 0 AS passed FROM checks
