"""paylens: transaction risk analytics on Apache Spark.

Landing files flow into bronze, silver and gold tables: quality rules,
pseudonymized accounts, insert-only merges, sliding-window velocity scores
and daily fraud reports, as batch jobs, Structured Streaming jobs and batch
replays of streams. See ``paylens.plans.runs`` for runnable jobs.
"""

__version__ = "0.1.0"
