"""Batch and stream readers of the stored input tables.

Each table lives at ``<base>/<name>.parquet``; readers apply the fixed schema
so that a file with drifted types fails loudly instead of silently changing
the plan, and so that column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise import schemas
from pickwise.session import ensure_settings

# What a micro-batch reads if it isn't limited to a number of files. Each batch reads or renews
# stored state, so many small files are taken together.
BATCH_BYTES = 256 << 20


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored input table with its fixed schema."""
    ensure_settings(spark)
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(base, name))


def stream_source_path(base: str, name: str) -> str:
    """Source path of a stored table for a file stream.

    The file source needs a folder or a glob, so the stored file's path is
    turned into a glob that matches exactly that file (or folder).
    """
    path = table_path(base, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder or glob of one input table's files as a stream, fixed schema.

    A micro-batch takes ``max_files`` files, or files of about BATCH_BYTES together.
    """
    ensure_settings(spark)
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(BATCH_BYTES))
    return spark.readStream.schema(schemas.RAW[name]).option(*limit).parquet(path)
