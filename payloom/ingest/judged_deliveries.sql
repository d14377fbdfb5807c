-- Every Baan line and every distinct hourly record, with its fields as text in Bronze order and its verdict.
WITH json_keys AS (
    SELECT ['ORA_INVOICE_ID', 'ORA_INVOICE_NUMBER', 'ORA_VENDOR_ID', 'ORA_VENDOR_NAME', 'ORA_INVOICE_DATE',
            'ORA_DUE_DATE', 'ORA_AMOUNT', 'ORA_CURRENCY', 'ORA_PAYMENT_TERMS', 'ORA_PO_NUMBER',
            'ORA_LINE_DESC', 'ORA_GL_ACCOUNT', 'ORA_COST_CENTER', 'ORA_STATUS', 'ORA_CREATED_AT',
            'ORACLE_ORG_ID', 'ORACLE_SOURCE'] AS oracle,
           ['INV_ID', 'INV_NUM', 'SUPPLIER_ID', 'SUPPLIER_NAME', 'INV_DATE', 'PAYMENT_DUE_DATE',
            'TOTAL_AMOUNT', 'CURRENCY', 'TERMS_CODE', 'PURCHASE_ORDER', 'DESCRIPTION', 'ACCOUNT_CODE',
            'DEPT_CODE', 'STATUS', 'CREATION_DATE'] AS oracle_second,
           ['WD_INVOICE_ID', 'WD_INVOICE_NUM', 'WD_SUPPLIER_ID', 'WD_SUPPLIER_NAME', 'WD_INVOICE_DATE',
            'WD_DUE_DATE', 'WD_AMOUNT', 'WD_CURRENCY', 'WD_PAY_TERMS', 'WD_PO_NUMBER', 'WD_MEMO',
            'WD_LEDGER_ACCOUNT', 'WD_COST_CENTER', 'WD_APPROVAL_STATUS', 'WD_CREATED_DATE', 'WD_TENANT_ID'] AS workday
),
records AS (
    SELECT source_system, record_id, batch_id::VARCHAR AS delivery, arrived_at, count(*) AS copies,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
    FROM hourly_batch_records
    WHERE source_system IN ('ORACLE', 'WORKDAY')
    GROUP BY ALL
),
split AS (
    SELECT records.* EXCLUDE (object),
           if(source_system = 'WORKDAY',
              [object ->> key FOR key IN workday],
              [coalesce(object ->> oracle[i], object ->> oracle_second[i]) FOR i IN range(1, 18)]) AS fields,
           CASE WHEN object IS NULL THEN 'no_json_object'
                WHEN list_count(fields) = 0 THEN 'no_known_value'
           END AS fault
    FROM records, json_keys
    UNION ALL BY NAME
    SELECT 'BAAN' AS source_system, file_name, line_no, file_name AS delivery, arrived_at,
           (line_no != 1 AND raw_line != '')::BIGINT AS copies,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           CASE WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quoting'
                WHEN len(fields) != 16 THEN 'wrong_field_count'
                WHEN fields[1] IS NULL THEN 'missing_id'
           END AS fault
    FROM baan_extract_lines
)
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN NOT regexp_full_match(fields[5], '\d{4}-\d\d-\d\d')
              OR try_cast(fields[5] AS DATE)::VARCHAR IS DISTINCT FROM fields[5] THEN 'unreadable:invoice_date'
            WHEN NOT regexp_full_match(fields[6], '\d{4}-\d\d-\d\d')
              OR try_cast(fields[6] AS DATE)::VARCHAR IS DISTINCT FROM fields[6] THEN 'unreadable:due_date'
            WHEN NOT regexp_full_match(fields[7], '-?\d{1,16}(\.\d\d?)?') THEN 'unreadable:invoice_amount'
            WHEN NOT regexp_full_match(fields[15], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              OR try_cast(fields[15] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM fields[15] THEN 'unreadable:created_at'
       END AS reason,
       CASE WHEN copies = 0 THEN 'skipped'
            WHEN reason IS NULL THEN 'accepted'
            WHEN reason IN ('no_json_object', 'bad_quoting', 'wrong_field_count') THEN 'malformed'
            ELSE 'invalid'
       END AS verdict
FROM split
