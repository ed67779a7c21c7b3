"""Batch jobs: each reads tables, applies operators and publishes tables."""
