"""Data sources and sinks for reading and publishing tables."""
