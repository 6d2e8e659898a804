"""Counterparty jobs: import lineage, change tracking, summary reports and duplicate detection."""
