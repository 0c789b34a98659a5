"""Writing rejected rows aside, with their reason, so a load never silently drops them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir


def write_quarantine(spark: SparkSession, rejected: DataFrame, label: str, folder: str | None = None) -> str:
    """Append rejected rows to ``folder`` (or a fresh folder in the shared area); returns the path."""
    path = folder or new_run_dir(spark, f"quarantine-{label}")
    rejected.write.mode("append").parquet(path)
    return path
