"""Column expressions for parsing and normalizing raw feed values. All run inside the JVM."""
