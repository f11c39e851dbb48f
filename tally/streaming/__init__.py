"""Structured Streaming jobs over folders where files land."""
