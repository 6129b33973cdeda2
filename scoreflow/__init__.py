"""scoreflow: game-event scoring, word counting, feed validation and table loading on Spark.

The package is organised by layer:

* ``scoreflow.sources``   – readers for tables, files, binary objects and streams
* ``scoreflow.functions`` – column expressions (parsers, tokenizers, formatters)
* ``scoreflow.operators`` – DataFrame-to-DataFrame building blocks
* ``scoreflow.plans``     – end-to-end batch jobs, each ``(spark, data_dir) -> DataFrame``
* ``scoreflow.streaming`` – Structured Streaming jobs over the same transforms
* ``scoreflow.sinks``     – writers for text, CSV and tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks", "session"]
