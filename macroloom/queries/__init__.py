"""Entry points that run each job and report from ``(spark, data_dir)`` with default settings.

The data directory is read-only and holds one Parquet table per entry in `macroloom.schemas`. Jobs
that write use a working store under the shared checkpoint directory and return its resulting
contents, so each function is a dry run of its job on a copy of the data.

The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
