"""Structured Streaming jobs over the bus log, landed text and landed feed objects.

Every job writes through a checkpointed query, so a restart resumes where it stopped. Sinks written
from ``foreachBatch`` are partitioned by batch id and written with dynamic partition overwrite, so a
replayed micro-batch replaces its own output instead of adding to it.
"""
