"""Structured Streaming versions of the incremental jobs.

Every streaming job keeps its progress and state in a checkpoint folder and
writes through an idempotent sink, so a stop at any point followed by a
restart from the same checkpoint neither loses nor repeats rows.
"""
