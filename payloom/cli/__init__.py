"""Command-line interface for all jobs and reports, with input and output locations passed as arguments."""
