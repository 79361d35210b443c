"""Named queries: each binds a job or report to the input tables and takes ``(spark, data_dir)``.

Queries whose jobs write output use a new directory under ``spark.checkpoint.dir``. Call the job
directly to choose the output directory. The ``*_sql`` modules compute the same results in plain
DuckDB SQL, as independent reference implementations for the tests.
"""
