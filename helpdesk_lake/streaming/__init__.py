"""Streaming upkeep of staged tables and running results with Structured Streaming."""
