"""Incremental versions of the line reports and of export loading, on Structured Streaming."""
