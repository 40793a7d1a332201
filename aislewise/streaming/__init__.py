"""Structured Streaming jobs that incrementally process new files and update warehouse tables.

Records may arrive days late and out of order, and none may be dropped. The jobs therefore use no watermarks,
and their results do not depend on how files are grouped into micro-batches.
"""
