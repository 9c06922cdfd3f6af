"""Structured Streaming jobs: word counts over text streams, app log file
ingestion, and topic consumers that keep their positions in a ledger."""
