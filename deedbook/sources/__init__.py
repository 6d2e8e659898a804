"""Readers and writers for tables, shared folders, workbooks and document files."""
