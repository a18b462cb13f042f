"""Structured Streaming sources and checkpointed jobs over landed files."""
