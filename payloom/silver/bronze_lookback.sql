WITH latest AS (
    SELECT source_system, invoice_id, source_identifier, document_kind, count(*) OVER id AS bronze_rows
    FROM ${bronze_history}
    WINDOW id AS (PARTITION BY source_system, invoice_id)
    QUALIFY row_number() OVER (
        id ORDER BY loaded_at DESC, source_identifier DESC NULLS LAST, document_kind DESC NULLS LAST) = 1
)
SELECT silver.*,
       if(source_system = 'SAP', source_identifier, NULL) AS sap_company_code,
       if(source_system = 'SAP', document_kind, NULL) AS sap_document_type,
       if(source_system = 'ORACLE', source_identifier, NULL) AS oracle_org_id,
       if(source_system = 'ORACLE', document_kind, NULL) AS oracle_source,
       if(source_system = 'BAAN', source_identifier, NULL) AS ban_company,
       if(source_system = 'WORKDAY', source_identifier, NULL) AS wd_tenant_id,
       coalesce(bronze_rows, 0) AS bronze_rows
FROM ${silver_ap_invoices} AS silver
LEFT JOIN latest USING (source_system, invoice_id)
