-- Works cell by cell, as text, since SQL can't choose a column by a value.
WITH baan AS (
    SELECT DISTINCT ON (ban_invoice_ref) * FROM bronze_baan_ap_invoices
    ORDER BY ban_created DESC NULLS LAST, ban_invoice_id DESC, loaded_at DESC
),
records (source_system, record) AS (
    SELECT 'SAP', to_json(texts) FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_sap_ap_invoices) AS texts
    UNION ALL
    SELECT 'ORACLE', to_json(texts) FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_oracle_ap_invoices) AS texts
    UNION ALL
    SELECT 'BAAN', to_json(texts) FROM (SELECT COLUMNS(*)::VARCHAR FROM baan) AS texts
    UNION ALL
    SELECT 'WORKDAY', to_json(texts) FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_workday_ap_invoices) AS texts
),
source_types (source_system, source_column, column_type) AS (
    SELECT 'SAP', column_name, column_type FROM (DESCRIBE bronze_sap_ap_invoices)
    UNION ALL SELECT 'ORACLE', column_name, column_type FROM (DESCRIBE bronze_oracle_ap_invoices)
    UNION ALL SELECT 'BAAN', column_name, column_type FROM (DESCRIBE bronze_baan_ap_invoices)
    UNION ALL SELECT 'WORKDAY', column_name, column_type FROM (DESCRIBE bronze_workday_ap_invoices)
),
target_types (target_column, column_type) AS (
    SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (source_system) FROM ${silver_ap_invoices})
),
winners AS (
    SELECT DISTINCT ON (source_system, target_column) *
    FROM field_mappings NATURAL JOIN source_types NATURAL JOIN target_types
    ORDER BY source_column
),
cells AS (
    SELECT row_no, source_system, target_column, value_map, column_type, record ->> source_column AS raw,
           [entry.silver_value FOR entry IN value_map IF entry.raw_value = (record ->> source_column)] AS mapped
    FROM (SELECT *, row_number() OVER () AS row_no FROM records SEMI JOIN field_mappings USING (source_system))
    LEFT JOIN winners USING (source_system)
)
SELECT * EXCLUDE (row_no, source_system)
         REPLACE (invoice_date::DATE AS invoice_date, due_date::DATE AS due_date,
                  invoice_amount::DECIMAL(18, 2) AS invoice_amount, created_at::TIMESTAMP AS created_at),
       source_system
FROM (
    PIVOT cells
    ON target_column IN ('invoice_id', 'invoice_number', 'vendor_id', 'vendor_name', 'invoice_date', 'due_date',
                         'invoice_amount', 'currency_code', 'payment_terms', 'po_number', 'line_description',
                         'gl_account', 'cost_center', 'approval_status', 'created_at')
    USING any_value(CASE WHEN value_map IS NULL OR column_type != 'VARCHAR' THEN raw
                         WHEN len(mapped) > 0 THEN mapped[1]
                         ELSE 'UNKNOWN'
                    END)
    GROUP BY row_no, source_system
)
