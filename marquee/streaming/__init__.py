"""Structured Streaming jobs over the loan and payment streams.

Each job reads a stream of raw rows (declared schema, arrival order),
keeps what it must remember in Spark's checkpointed state store, and
writes to a table keyed so that replaying a micro-batch after a failure
changes nothing. Start a job with ``start_*`` and a trigger of your
choice, or run it over everything that has arrived with ``run_available``.
"""
