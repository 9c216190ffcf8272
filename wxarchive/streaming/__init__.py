"""Structured Streaming jobs that keep archive answers current as rows arrive."""
