"""Structured Streaming versions of the jobs: the input tables arrive as appended rows.

Every query keeps its progress in a checkpoint location, so a restarted query
resumes without losing or double-counting input, and it emits an updated result
after each trigger. Results are written per micro-batch under ``<output>/epoch=<id>``;
a retried micro-batch rewrites its own folder, which keeps the sink idempotent.
"""
