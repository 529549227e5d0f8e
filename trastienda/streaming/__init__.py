"""Structured Streaming jobs that keep warehouse tables current as records and files arrive."""
