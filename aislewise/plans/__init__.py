"""Batch jobs. Each takes a session and a source, stores what it has to, and returns its result."""
