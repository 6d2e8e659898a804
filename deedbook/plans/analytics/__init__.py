"""Workflow analytics based on the status history, generation log and document families."""
