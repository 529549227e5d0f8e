"""Spark ML models trained on warehouse data: routing, propensity, segmentation and forecasting."""
