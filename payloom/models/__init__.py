"""Invoice models for account classification, high-value count forecasting, anomaly detection and vendor matching."""
