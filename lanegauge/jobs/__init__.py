"""Batch jobs that maintain persisted outputs. Each is safe to rerun after a failure."""
