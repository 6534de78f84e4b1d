"""Structured Streaming over landed tables: file-stream reads and checkpointed, idempotent flows."""
