"""Data quality: pre-load feed checks, post-load warehouse checks and duplicate detection."""
