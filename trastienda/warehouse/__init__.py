"""The star schema: table definitions, record transformations and table storage."""
