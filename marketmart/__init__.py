"""marketmart: a Spark engine for daily crypto-market snapshots.

It lands JSON market responses as a date-partitioned raw layer, stages them
into a typed table keyed by ``(load_date, id)``, builds a coin dimension and a
daily market fact, checks the layers for missing values, repeats and broken
references, and derives market analytics from the staged history. Every step
is a DataFrame function made of built-in Spark expressions, so one day and a
multi-year backfill run through the same plan.
"""

__all__ = ["schemas", "session"]
