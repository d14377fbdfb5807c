WITH changes AS (SELECT DISTINCT * FROM sap_change_feed WHERE change_type != 'D'),
waits AS (
    SELECT invoice_id, sap_company_code, changed_at AS pending_at,
           (SELECT arg_min(later.changed_at, later.change_seq)
            FROM changes AS later
            WHERE later.invoice_id = pending.invoice_id AND later.change_seq > pending.change_seq
              AND later.approval_status = 'APPROVED') AS approved_at
    FROM (
        SELECT DISTINCT ON (invoice_id) * FROM changes WHERE approval_status = 'PENDING' ORDER BY change_seq
    ) AS pending
)
SELECT waits.*, floor(date_diff('microsecond', pending_at, approved_at) / 1e6)::BIGINT AS wait_seconds, change_count
FROM waits JOIN (SELECT invoice_id, count(*) AS change_count FROM changes GROUP BY ALL) USING (invoice_id)
