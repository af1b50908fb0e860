"""Structured Streaming services.

Each service takes a streaming DataFrame and an output directory, which also holds its checkpoint. Late
data is never dropped, and a service restarted on the same directory resumes from its checkpoint with
exactly-once semantics.
"""
