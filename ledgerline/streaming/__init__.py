"""Structured Streaming versions of the marts, restartable after a stop."""
