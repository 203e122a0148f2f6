"""Structured Streaming jobs that incrementally update features, scores and matches.

Each job takes a streaming DataFrame and a directory for its output table and checkpoint. When restarted with
the same directory, it resumes from the checkpoint with exactly-once semantics.
"""
