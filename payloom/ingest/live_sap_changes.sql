-- The last change of every invoice that the feed doesn't leave deleted.
SELECT * FROM sap_change_feed
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_seq DESC) = 1 AND change_type != 'D'
