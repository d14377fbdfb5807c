"""Silver layer: invoices from all four systems in one schema, with standard statuses and Baan re-sends deduplicated."""
