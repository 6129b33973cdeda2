"""End-to-end batch jobs. Each public job takes ``(spark, data_dir)`` (plus optional parameters)
and returns its result as a DataFrame; the ``run_*`` variants also write the job's sink."""
