"""Structured Streaming versions of the loads and of two running marts.

Each stream writes through ``foreachBatch`` with writes that are idempotent
per micro-batch (whole-day or whole-bucket overwrites derived from stored
state), and keeps its progress in a checkpoint folder, so a restart after a
stop neither loses nor repeats rows.
"""
