WITH extended_sap AS MATERIALIZED ${sap_change_merge},
extended_oracle AS MATERIALIZED (
    FROM bronze_oracle_ap_invoices UNION ALL SELECT * EXCLUDE (record_id) FROM ${oracle_hourly_ingest}
),
extended_workday AS MATERIALIZED (
    FROM bronze_workday_ap_invoices UNION ALL SELECT * EXCLUDE (record_id, was_held) FROM ${workday_gated_ingest}
),
extended_baan AS MATERIALIZED (FROM bronze_baan_ap_invoices UNION ALL BY NAME FROM ${baan_lines_ingest}),
inputs (source_system, input_rows) AS (
    SELECT 'SAP', count(*) FROM extended_sap
    UNION ALL SELECT 'ORACLE', count(*) FROM extended_oracle
    UNION ALL SELECT 'BAAN', count(*) FROM extended_baan
    UNION ALL SELECT 'WORKDAY', count(*) FROM extended_workday
),
rejections AS (
    SELECT source_system, count(*) AS rejected
    FROM ${judged_deliveries} WHERE verdict IN ('malformed', 'invalid') GROUP BY ALL
),
gold AS (
    -- Within this subquery the extended tables stand in for Bronze.
    WITH bronze_sap_ap_invoices AS (FROM extended_sap),
    bronze_oracle_ap_invoices AS (FROM extended_oracle),
    bronze_workday_ap_invoices AS (FROM extended_workday),
    bronze_baan_ap_invoices AS (
        SELECT * EXCLUDE (file_name, line_no) FROM extended_baan
        QUALIFY row_number() OVER (PARTITION BY ban_invoice_ref, ban_created, ban_invoice_id, loaded_at
                                   ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
    )
    FROM ${gold_ap_invoices}
)
SELECT source_system, coalesce(rejected, 0) AS rejected, input_rows, count(approval_status) AS silver_rows,
       count(*) FILTER (approval_status = 'UNKNOWN') AS unknown_status_rows,
       count(*) FILTER (is_high_value) AS high_value_rows, coalesce(sum(amount_usd), 0) AS total_usd
FROM inputs LEFT JOIN rejections USING (source_system) LEFT JOIN gold USING (source_system)
GROUP BY ALL
