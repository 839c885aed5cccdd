"""Warehouse builders, analytic queries and data-quality checks."""
