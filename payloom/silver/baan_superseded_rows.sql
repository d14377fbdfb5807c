WITH baan AS MATERIALIZED (SELECT * FROM ${ranked_history} WHERE source_system = 'BAAN')
SELECT lost.invoice_id, lost.invoice_number, lost.vendor_id, lost.invoice_amount, lost.currency_code,
       lost.created_at, lost.loaded_at, kept.invoice_id AS kept_invoice_id, kept.invoice_amount AS kept_amount,
       CASE WHEN lost.invoice_id = kept.invoice_id AND lost.loaded_at = kept.loaded_at THEN 'COPY'
            WHEN lost.invoice_number IS NULL THEN 'NULL_REF'
            WHEN lost.vendor_id != kept.vendor_id THEN 'OTHER_VENDOR'
            WHEN sign(lost.invoice_amount) * sign(kept.invoice_amount) = -1 THEN 'OTHER_SIGN'
            ELSE 'RESENT'
       END AS reason
FROM baan AS lost
JOIN baan AS kept ON lost.invoice_number IS NOT DISTINCT FROM kept.invoice_number
WHERE kept.place = 1 AND lost.place > 1
