"""Structured Streaming sinks, runners and stateful operators."""
