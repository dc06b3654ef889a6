"""Batch jobs. Each composes operators and orders its writes so it can be safely interrupted."""
