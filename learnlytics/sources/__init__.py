"""Readers: warehouse tables, raw JSON logs and topic feeds."""
