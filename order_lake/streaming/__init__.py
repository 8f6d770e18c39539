"""Structured Streaming jobs over landed objects and storage notifications.

All of them checkpoint their progress, so a stopped query resumes where it
left off, and their sinks are written so that a replayed micro-batch leaves
the same result: the file sink's commit log, or one folder per batch id that
a replay overwrites, or partition-scoped merges that are idempotent.
"""
