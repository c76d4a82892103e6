"""Readers for landed payloads and curated tables, and the sinks that publish results."""
