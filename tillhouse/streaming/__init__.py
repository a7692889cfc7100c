"""Structured Streaming applications that keep tables up to date from the topics."""
