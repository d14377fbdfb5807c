"""Ingestion from landing to Bronze: Baan's nightly files, the hourly connectors' batches and SAP's change feed."""
