WITH objects AS MATERIALIZED (
    SELECT DISTINCT * FROM hourly_batch_records
    WHERE source_system IN ('ORACLE', 'WORKDAY') AND json_valid(payload) AND regexp_matches(payload, '^\s*\{')
),
sent AS (SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM objects),
known (source_system, field_name, mapping) AS (
    SELECT 'ORACLE', upper(column_name), 'FIRST_NAME'
    FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM bronze_oracle_ap_invoices)
    UNION ALL
    SELECT 'WORKDAY', upper(column_name), 'FIRST_NAME'
    FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM bronze_workday_ap_invoices)
    UNION ALL
    SELECT 'ORACLE',
           unnest(['INV_ID', 'INV_NUM', 'SUPPLIER_ID', 'SUPPLIER_NAME', 'INV_DATE', 'PAYMENT_DUE_DATE',
                   'TOTAL_AMOUNT', 'CURRENCY', 'TERMS_CODE', 'PURCHASE_ORDER', 'DESCRIPTION', 'ACCOUNT_CODE',
                   'DEPT_CODE', 'STATUS', 'CREATION_DATE']),
           'SECOND_NAME'
)
SELECT source_system, field_name, coalesce(mapping, 'UNMAPPED') AS mapping, count(*) AS record_count,
       count(payload ->> ('/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS filled_count,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sent LEFT JOIN known USING (source_system, field_name)
GROUP BY ALL
