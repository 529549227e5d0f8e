"""Batch jobs that populate the warehouse: loads, backfills, the star schema and exports."""
