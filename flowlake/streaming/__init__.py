"""Structured Streaming jobs: flow pipelines and checkpointed ingest streams.

Every stream writes through a file sink with its own checkpoint, so a restart
resumes from the last committed micro-batch: no row is lost or written twice,
and readers of a sink folder see only committed files.
"""
