"""Data quality checks on stored tables: constraints, keys, consistency and incoming form quality over time."""
