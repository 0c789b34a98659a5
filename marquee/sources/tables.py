"""Reading warehouse tables from a folder of Parquet tables.

A warehouse folder holds one Parquet table per name, at ``<folder>/<name>.parquet``
(a single file or a directory of part files; the listing history is partitioned
by date). Reads use the declared schema, so column types never depend on what a
writer inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared schema."""
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(folder, name)).select(*spec.column_names)
