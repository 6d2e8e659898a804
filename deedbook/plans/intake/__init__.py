"""Counterparty intake: stage uploaded workbooks, validate them and import them into the core tables."""
