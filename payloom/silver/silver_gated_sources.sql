SELECT * FROM ${silver_ap_invoices} WHERE source_system IN ('SAP', 'ORACLE', 'BAAN')
