"""Structured Streaming jobs over an arriving note store, and the upsert they share with batch merges."""
