"""Operators that need one global order over a large table without sending it through a single
task: dense numbering (surrogate keys) and running totals or maxima.

The table is range-partitioned on the order, sorted inside each partition and checkpointed to
the shared checkpoint folder, which fixes the partition boundaries. Each partition then numbers
or accumulates its own rows, and a table with one row per partition (bounded by the partition
count, so safe to broadcast) carries the offsets of all earlier partitions. The result does not
depend on the number of partitions or on where the range boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwforge.session import checkpoint_dir

_PART = "_part"
_IDX = "_idx"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def range_partitioned(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned and sorted by ``order``, checkpointed, with the partition number
    ``_part`` and the position inside the partition ``_idx`` (both follow the global order)."""
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    return (
        ranged.withColumn("_mid", mid)
        .withColumn(_PART, F.shiftright(F.col("_mid"), 33).cast("int"))
        .withColumn(_IDX, F.col("_mid") - F.shiftleft(F.col(_PART).cast("long"), 33))
        .drop("_mid")
    )


def _offsets(per_part: DataFrame, value: str, how: str) -> DataFrame:
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.sum(value) if how == "sum" else F.max(value)
    return per_part.select(_PART, agg.over(earlier).alias("_offset"))


def dense_number(df: DataFrame, order: list[Column], name: str, start=1, partitions: int | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` (which must be a total order) and add ``start``,
    an int or a one-value Column such as a scalar subquery."""
    ranged = range_partitioned(df, order, partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_n", "sum")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col(_IDX)).cast("long"))
        .drop(_PART, _IDX, "_offset")
    )


def running(df: DataFrame, order: list[Column], value: str, name: str, how: str = "sum",
            include_current: bool = True, partitions: int | None = None) -> DataFrame:
    """Running sum or maximum of ``value`` over the global ``order``; with ``include_current``
    false the current row is left out (NULL for the first row)."""
    ranged = range_partitioned(df, order, partitions)
    upper = 0 if include_current else -1
    inside = Window.partitionBy(_PART).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, upper)
    agg = F.sum if how == "sum" else F.max
    totals = ranged.groupBy(_PART).agg(agg(value).alias("_total"))
    offsets = _offsets(totals, "_total", how)
    local = ranged.withColumn("_local", agg(value).over(inside)).join(F.broadcast(offsets), _PART)
    if how == "sum":
        combined = F.when(F.col("_local").isNull() & F.col("_offset").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_local"), F.col("_offset"))
    return local.withColumn(name, combined).drop(_PART, _IDX, "_local", "_offset")
