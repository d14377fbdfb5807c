"""Accounts-payable invoices from four ERP systems, consolidated, checked and analysed on Spark."""
