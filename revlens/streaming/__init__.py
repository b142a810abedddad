"""Structured Streaming jobs: ingest, running counts, running accuracy and request scoring.

Every stream keeps its progress in a checkpoint folder, so a job stopped at
any point and started again neither loses nor repeats input. Sinks are
idempotent: the file sink commits each batch once, and ``foreachBatch``
writers replace the folder of the batch they are given, so a replayed batch
overwrites its own earlier attempt.
"""
