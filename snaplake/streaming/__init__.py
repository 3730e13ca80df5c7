"""Incremental silver, gold and gate jobs on Structured Streaming."""
