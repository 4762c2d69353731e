"""Structured Streaming jobs: running review reports and the checkpointed
review-feed upsert, with exactly-once epoch sinks."""
