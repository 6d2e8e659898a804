"""Document lifecycle jobs: creation, numbering, status changes and rendering."""
