"""Structured Streaming jobs: incremental ingest, live features, bounded-batch flags, event routing.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch so that a replay of the same batch id replaces what it wrote
before (per-batch output folders, or the exactly-once file sink); a job that
is stopped and restarted on the same folders therefore loses and repeats
nothing.
"""
