"""Data quality: pass/fail check suites and diagnostic reports that explain their results."""
