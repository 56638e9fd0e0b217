"""What changed between two versions of a table, and applying it.

Rows are compared by a digest of all their columns, so only keys and digests are shuffled; the
values of changed rows are then read from the version that has them. A NULL differs from an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def row_digest(columns: list[str]) -> Column:
    """16 bytes that differ if any column does."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))


def change_feed(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``OPERATION`` and the row for every key that one version has and the other doesn't, or that has
    another row in ``new``: the new row of inserts and updates, the old one of deletes.

    Keys are unique and not NULL, as in any published staging table; both versions have the same columns."""
    columns = new.columns
    seen = old.select(*(F.col(k).alias(f"_o_{k}") for k in key), row_digest(columns).alias("_old"))
    now = new.select(*key, row_digest(columns).alias("_new"))
    same = [F.col(k) == F.col(f"_o_{k}") for k in key]
    changed = now.join(seen, same, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *(F.coalesce(k, f"_o_{k}").alias(k) for k in key),
        F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE).otherwise(UPDATE).alias("OPERATION"))
    gone = F.col("OPERATION") == DELETE
    return new.join(changed.where(~gone), key).select("OPERATION", *columns).unionByName(
        old.join(changed.where(gone), key).select("OPERATION", *columns))


def apply_changes(old: DataFrame, feed: DataFrame, key: list[str]) -> DataFrame:
    """The newer version, from the older one and the feed between them."""
    return old.join(feed.select(*key), key, "left_anti").select(*old.columns).unionByName(
        feed.where(F.col("OPERATION") != DELETE).select(*old.columns))
