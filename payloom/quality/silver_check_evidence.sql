WITH silver AS MATERIALIZED ${silver_ap_invoices},
added AS (SELECT * FROM silver WHERE source_system IN ('BAAN', 'WORKDAY')),
nulls AS (
    SELECT source_system, count(*) - count(COLUMNS([
        'invoice_id', 'invoice_number', 'vendor_id', 'invoice_amount', 'gl_account', 'approval_status', 'created_at']))
    FROM added GROUP BY source_system
),
counts (check_no, source_system, item, row_count, is_expected) AS (
    SELECT 1, source_system, NULL, count(*), true FROM silver GROUP BY source_system
    UNION ALL
    SELECT 2, source_system, item, n, n = 0
    FROM nulls AS named (source_system, invoice_id, invoice_number, vendor_id, invoice_amount, gl_account,
                         approval_status, created_at)
    UNPIVOT (n FOR item IN (COLUMNS(* EXCLUDE source_system)))
    UNION ALL
    SELECT 3, source_system, approval_status, count(*), approval_status IN ('APPROVED', 'PENDING', 'UNKNOWN')
    FROM added GROUP BY source_system, approval_status
    UNION ALL
    SELECT 6, * FROM ${dq_currency_codes} WHERE source_system IN ('BAAN', 'WORKDAY')
    UNION ALL
    SELECT 9, * FROM ${dq_payment_terms} WHERE source_system IN ('BAAN', 'WORKDAY')
)
SELECT row_number() OVER (ORDER BY check_no, source_system, item NULLS LAST) AS line_no, * FROM counts ORDER BY line_no
