"""Structured Streaming jobs: live log state, live ledger lookup, file ingestion into Bronze."""
