"""Trastienda: a PySpark e-commerce data warehouse, from raw JSON feeds to reports and models."""

__version__ = "0.1.0"
