"""Structured Streaming jobs: sign-ins appended exactly once, running sign-in counts and the write-feed ingest."""
