WITH formats (source_system, column_name, pattern) AS (
    VALUES ('BAAN', 'invoice_id', 'BAN-\d{3,}'), ('BAAN', 'vendor_id', 'BV-\d{3,}'),
           ('BAAN', 'gl_account', 'GL-\d{3}'), ('BAAN', 'cost_center', 'BC-[0-9A-Z]{2,3}'),
           ('WORKDAY', 'invoice_id', 'WD-\d{3,}'), ('WORKDAY', 'invoice_number', 'WD-AP-\d{5,}'),
           ('WORKDAY', 'vendor_id', 'WS-\d{3,}'), ('WORKDAY', 'po_number', 'WPO-\d{4,}'),
           ('WORKDAY', 'gl_account', 'LA-\d{4}'), ('WORKDAY', 'cost_center', 'WCC-[0-9A-Z]{4}')
),
codes AS (
    UNPIVOT ${silver_ap_invoices}
    ON invoice_id, invoice_number, vendor_id, po_number, gl_account, cost_center INTO NAME column_name VALUE code
)
SELECT source_system, column_name, count(code) AS checked,
       count(*) FILTER (NOT regexp_full_match(code, pattern)) AS violations,
       min(code) FILTER (NOT regexp_full_match(code, pattern)) AS example
FROM formats LEFT JOIN codes USING (source_system, column_name)
GROUP BY source_system, column_name
