"""Domain model: code lists, the counterparty form, data quality rules and table definitions."""
