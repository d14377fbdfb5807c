-- Gold, with SAP's merged table standing in for its Bronze table.
WITH merged AS MATERIALIZED ${sap_change_merge}
SELECT * FROM (WITH bronze_sap_ap_invoices AS (FROM merged) FROM ${gold_ap_invoices})
