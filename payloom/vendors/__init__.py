"""Vendor analytics derived from invoices: vendor directory, entity resolution and invoice anomaly detection."""
