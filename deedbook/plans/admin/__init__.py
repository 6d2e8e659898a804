"""Warehouse setup and maintenance of users, legal entities, templates and code dictionaries."""
