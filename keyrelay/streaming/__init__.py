"""Restartable Structured Streaming queries and their micro-batch handlers."""
