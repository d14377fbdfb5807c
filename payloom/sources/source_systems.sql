SELECT unnest(['SAP', 'ORACLE', 'BAAN', 'WORKDAY']) AS source_system
