"""Gold layer: Silver invoices enriched with USD amounts, standard terms, and unified accounts and cost centers."""
