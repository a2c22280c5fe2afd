"""Data sources and sinks: tables, log files, topics, stores and scratch space."""
