"""Batch jobs that load, update or export warehouse tables."""
