"""Predictive models trained on historical workflow data.

Each job trains on data before a cutoff, saves its model to the new folder ``output``, and scores later data with
the saved model. Training starts from integer counts, so predictions are reproducible across runs.
"""
