"""Continuous versions of the fact load and of running revenue totals.

Each stream reads Parquet files as they arrive in a folder and keeps its
progress in a checkpoint folder, so a stopped stream resumes where it left off
without losing or repeating a row: the file sink commits every batch to its
own log, and running totals live in Spark's state store, written out whole
after each batch.
"""

from tallystar.streaming.jobs import customer_spend, daily_revenue, fact_append, track_revenue

__all__ = ["customer_spend", "daily_revenue", "fact_append", "track_revenue"]
