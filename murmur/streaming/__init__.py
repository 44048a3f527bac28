"""Structured Streaming jobs with checkpointed sources and idempotent sinks."""
