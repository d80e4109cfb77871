"""Structured Streaming jobs: relay, stream indexing and stateful views."""
