"""Structured Streaming jobs that incrementally update warehouse tables from the site's feeds."""
