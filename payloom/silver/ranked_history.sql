-- The Bronze history with both Silver statuses. Of any set of its rows, Silver keeps the best `place`
-- per Baan invoice number; all other rows have place 1.
SELECT * REPLACE (
           CASE WHEN source_system || '/' || approval_status IN
                     ('SAP/APPROVED', 'ORACLE/VALIDATED', 'BAAN/POSTED', 'BAAN/APPROVED', 'WORKDAY/Approved')
                THEN 'APPROVED'
                WHEN approval_status = if(source_system = 'WORKDAY', 'In Review', 'PENDING') THEN 'PENDING'
                ELSE 'UNKNOWN'
           END AS approval_status),
       approval_status AS raw_status,
       CASE WHEN source_system || '/' || approval_status IN ('ORACLE/VALIDATED', 'BAAN/POSTED') THEN 'APPROVED'
            WHEN source_system != 'WORKDAY' THEN approval_status
            WHEN approval_status = 'In Review' THEN 'PENDING'
            ELSE upper(approval_status)
       END AS traceable_status,
       if(source_system != 'BAAN', 1, row_number() OVER (
           PARTITION BY source_system, invoice_number
           ORDER BY created_at DESC NULLS LAST, invoice_id DESC, loaded_at DESC)) AS place
FROM ${bronze_history}
