"""Structured Streaming jobs with event-time semantics and checkpointed restart."""
