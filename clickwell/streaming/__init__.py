"""Structured Streaming helpers: runners and replay-safe sinks."""
