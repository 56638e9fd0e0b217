"""Source tables stored as Parquet, one dataset per table, in a source folder.

Extract tables (sites, stores, staff, representatives) hold one full copy of the table per
``SNAPSHOT_DATE``; most jobs use only the latest extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = "SNAPSHOT_DATE"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def latest_extract(df: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Rows of the greatest SNAPSHOT_DATE. The maximum is a scalar subquery: a one-row aggregate
    that Spark runs first and then uses as a filter on the scan."""
    latest = df.where(F.col(SNAPSHOT) == df.select(F.max(SNAPSHOT)).scalar())
    return latest if keep_snapshot else latest.drop(SNAPSHOT)
