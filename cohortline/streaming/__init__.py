"""Structured Streaming jobs: the loads and marts kept current as rows arrive."""
