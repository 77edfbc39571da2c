"""Structured Streaming jobs: landed-file ingestion, the event fact kept up
to date per delivery, and daily sentiment as a stateful window."""
