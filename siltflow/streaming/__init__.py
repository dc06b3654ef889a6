"""Structured Streaming jobs that keep raw tables, staging tables and marts up to date."""
