"""Structured Streaming jobs: the repeated incremental run as checkpointed streams."""
