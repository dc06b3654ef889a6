"""Data sources: files, saved API responses and the live API."""
