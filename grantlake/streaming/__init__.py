"""Structured Streaming jobs: incremental ingest and running counts over arriving bulk files.

Every job reads a folder where new raw files (Parquet copies of the bulk
files) keep arriving, records its progress in a checkpoint folder so a
restart resumes exactly where it stopped, and writes to a sink that is
exactly-once: either Spark's file sink, or a ``foreachBatch`` writer that
stores each micro-batch under its batch id (a re-run batch replaces its own
folder, never adds to it).
"""
