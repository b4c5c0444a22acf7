"""Structured Streaming jobs over a landed line feed: the live collector, stream enrichment,
windowed rule counts, delivery tracking, rate and burst alerts, and event sessions."""
