"""Structured Streaming jobs: continuous cleaning, profiling and scoring.

Each job runs with a checkpoint folder, so a restart after a stop resumes where
it left off; sinks are either the exactly-once file sink (appends) or an
idempotent overwrite per micro-batch (running totals).
"""
