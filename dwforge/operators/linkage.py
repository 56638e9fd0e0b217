"""Linking the rows of two tables that describe the same things but share no key.

Candidates are rows that agree in one of several combinations of attributes, so no pair is formed
without a reason. Each candidate pair gets a weight of evidence in bits: an attribute that agrees
counts as much as agreeing by chance would be surprising, one that differs counts against the pair, and a
missing one says nothing. A pair is linked if its evidence outweighs how unlikely a match of any two rows
is, and each row is the other's best partner.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Evidence against a pair, in bits, of an attribute that differs: one in five true pairs may differ in it.
DIFFERS = math.log2(1 / 5)


def surprise(rows: DataFrame, attributes: list[str]) -> dict[str, float]:
    """For each attribute, how many bits it says that two rows agree in it: the negative logarithm of how
    often two random rows do. One number per attribute leaves the cluster."""
    values = rows.select(F.explode(F.array(*(F.struct(F.lit(a).alias("a"), F.col(a).alias("v")) for a in attributes))).alias("x")).select("x.*")
    counts = values.where(F.col("v").isNotNull()).groupBy("a", "v").count()
    found = counts.groupBy("a").agg((F.sum(F.col("count").cast("double") ** 2) / F.sum("count").cast("double") ** 2).alias("p")).collect()
    return dict.fromkeys(attributes, 0.0) | {r.a: -math.log2(r.p) for r in found}


def evidence(bits: dict[str, float], together: list[str]) -> Column:
    """The weight of a pair with columns ``l_<attribute>`` and ``r_<attribute>``. Texts that differ in a
    fifth of their characters at most are taken for misspelt and count half. Attributes that change
    ``together`` count against a pair once."""
    def weight(name: str, agrees: float) -> Column:
        left, right = F.col(f"l_{name}"), F.col(f"r_{name}")
        close = F.levenshtein(left, right) * 5 <= F.greatest(F.length(left), F.length(right))
        return F.when(left.isNull() | right.isNull(), 0.0).when(left == right, agrees).when(close, agrees / 2).otherwise(DIFFERS)

    weights = {name: weight(name, agrees) for name, agrees in bits.items()}
    total = reduce(Column.__add__, weights.values())
    changed = reduce(Column.__add__, ((weights[name] < 0).cast("int") for name in together), F.lit(0))
    return total - F.greatest(changed - 1, F.lit(0)) * DIFFERS


def link(left: DataFrame, right: DataFrame, key: str, attributes: list[str], blocks: list[list[str]],
         together: list[str] | None = None) -> DataFrame:
    """``left_key`` and ``right_key`` of each pair of rows judged to be the same. Both tables have ``key``, used
    only to name the rows and to choose between equally good pairs, and text ``attributes``.

    ``blocks`` are the combinations of attributes of which a candidate pair shares at least one. Rows that
    are equal in all attributes are paired off one to one first, so many copies give no more pairs than rows."""
    total = min(left.count(), right.count())
    if not total:
        return left.select(F.col(key).alias("left_key"), F.col(key).alias("right_key")).limit(0)
    bits = surprise(left.select(attributes).unionByName(right.select(attributes)), attributes)
    copies = Window.partitionBy(*attributes).orderBy(key)

    def side(rows: DataFrame, name: str) -> DataFrame:
        numbered = rows.select(key, *attributes).withColumn("copy", F.row_number().over(copies))
        return numbered.select(*(F.col(c).alias(f"{name}_{c}") for c in numbered.columns))

    a, b = side(left, "l"), side(right, "r")
    same = reduce(Column.__and__, (F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) for c in [*attributes, "copy"]))
    equal = a.join(b, same)
    a, b = a.join(equal.select(f"l_{key}"), f"l_{key}", "left_anti"), b.join(equal.select(f"r_{key}"), f"r_{key}", "left_anti")

    def shared(rows: DataFrame, name: str) -> DataFrame:
        """A row for each combination whose attributes are all known."""
        parts = [F.when(reduce(Column.__and__, (F.col(f"{name}_{c}").isNotNull() for c in block)),
                        F.struct(F.lit(i).alias("i"), F.to_json(F.array(*(F.col(f"{name}_{c}") for c in block))).alias("values")))
                 for i, block in enumerate(blocks)]
        return rows.withColumn("block", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())))

    near = shared(a, "l").join(shared(b, "r"), "block").drop("block").dropDuplicates([f"l_{key}", f"r_{key}"])
    pairs = equal.unionByName(near).withColumn("weight", evidence(bits, together or [])).where(F.col("weight") > math.log2(total))
    best = [Window.partitionBy(f"{s}_{key}").orderBy(F.desc("weight"), f"{o}_{key}") for s, o in ("lr", "rl")]
    return pairs.select(f"l_{key}", f"r_{key}", *(F.row_number().over(w).alias(f"place{i}") for i, w in enumerate(best))).where(
        "place0 = 1 and place1 = 1").select(F.col(f"l_{key}").alias("left_key"), F.col(f"r_{key}").alias("right_key"))
