"""Pre-run policy validation, and audits of the utility and disclosure risk of masked data."""
