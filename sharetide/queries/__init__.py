"""Predefined queries over a data directory (see `sharetide.sources.tables`), each taking ``(spark, data_dir)``.

Queries that write intermediate tables use a new directory under ``spark.checkpoint.dir``. To choose the location, call
the job in `sharetide.plans` or `sharetide.streaming` directly. Queries expressible in plain SQL have a DuckDB reference
query next to the function. It is written for clarity rather than scale, and the tests compare the two results.
"""
