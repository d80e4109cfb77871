"""tidemark: sensor-telemetry ingest and analytics on Spark.

Relays topic-feed messages to a queue, parses and validates them under the
stream and batch dialects, writes JSON documents to an append-only document
store, and runs per-device analytics, all as DataFrame and Structured
Streaming jobs.  Query functions live in ``tidemark.plans``; the command-line
job runner is ``tidemark.cli``.
"""
