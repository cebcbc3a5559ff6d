"""Structured Streaming jobs over the point-of-sale (POS) message feed."""
