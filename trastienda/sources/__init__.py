"""Data sources and sinks: feed tables, JSON files and SQL databases."""
