"""Streaming queries that update tables incrementally as feed files arrive."""
