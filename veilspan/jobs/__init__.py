"""Batch jobs that modify a topic or a store. Each is safe to rerun after a failure."""
