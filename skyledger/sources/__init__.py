"""Data sources: input tables, the feed registry, the API, payloads and topic messages."""
