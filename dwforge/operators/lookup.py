"""As-of lookup: swap a business code on a fact for the surrogate key of the dimension version
valid on the fact's date.

An equi-join on the business key with a residual range condition, so Spark plans a hash or
sort-merge join (never a nested loop). Versions never overlap, so the row count is unchanged; no
match, a NULL code or a NULL date gives the unknown key -1. A hot business key (one site with a
large share of orders) is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.operators.ordered import running

UNKNOWN_KEY = -1


def lookup_as_of(fact: DataFrame, fact_key: str, fact_date: str, versions: DataFrame, version_key: str,
                 sk: str, out: str | None = None, extra: list[str] = ()) -> DataFrame:
    """Add column ``out`` (default ``sk``) to ``fact``; ``extra`` version columns come along."""
    out = out or sk
    v = versions.select(
        F.col(version_key).alias("_vk"), F.col("VALID_FROM").alias("_vf"), F.col("VALID_TILL").alias("_vt"),
        F.col(sk).alias("_sk"), *[F.col(c).alias(f"_x_{c}") for c in extra])
    cond = (
        (F.col(fact_key) == F.col("_vk"))
        & (F.col("_vf") <= F.col(fact_date))
        & (F.col("_vt").isNull() | (F.col(fact_date) < F.col("_vt")))
    )
    j = fact.join(v, cond, "left")
    return j.select(
        *[fact[c] for c in fact.columns],
        F.coalesce(F.col("_sk"), F.lit(UNKNOWN_KEY)).cast("long").alias(out),
        *[F.col(f"_x_{c}").alias(c) for c in extra])


def lookup_as_of_in_order(fact: DataFrame, fact_key: str, fact_date: str, versions: DataFrame, version_key: str,
                          sk: str, out: str | None = None) -> DataFrame:
    """``lookup_as_of`` for entities with very many versions, where comparing each fact row with every
    version of its key would take too long.

    Facts and versions are put in one order by key and date, and every fact row takes the last version
    before it. That version is a running maximum, so a key with very many rows is spread over tasks."""
    version = F.struct(F.col(version_key).alias("key"), F.col("VALID_FROM").alias("since"), F.col("VALID_TILL").alias("till"), F.col(sk).alias("sk"))
    v = versions.select(F.col(version_key).alias("_key"), F.col("VALID_FROM").alias("_date"), F.lit(0).alias("_kind"), version.alias("_version"))
    f = fact.select(F.col(fact_key).alias("_key"), F.col(fact_date).alias("_date"), F.lit(1).alias("_kind"), F.struct(*fact.columns).alias("_row"))
    order = [F.col("_key").asc(), F.col("_date").asc(), F.col("_kind").asc()]
    last = running(v.unionByName(f, allowMissingColumns=True), order, "_version", "_last", how="max").where("_kind = 1")
    valid = (F.col("_last.key") == F.col("_key")) & (F.col("_last.till").isNull() | (F.col("_date") < F.col("_last.till")))
    return last.select("_row.*", F.when(valid & F.col("_date").isNotNull(), F.col("_last.sk")).otherwise(UNKNOWN_KEY).cast("long").alias(out or sk))
