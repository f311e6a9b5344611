"""End-to-end jobs over a data folder. Each takes ``(spark, data_dir)`` and returns its report.

Jobs that write data also take ``output``, a folder that must not exist yet. It defaults to a new
folder under ``spark.checkpoint.dir``. Each ``.sql`` file is a DuckDB reference implementation of
the job with the same name, and the tests check that their results match.
"""
