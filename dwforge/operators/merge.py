"""Merging the twins: one entity kept by two source systems under different column names.

Rows with equal codes are one entity. Each attribute takes the first system's value, else the
second's; each system's own key is kept (NULL where that system lacks the entity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_twins(first: DataFrame, second: DataFrame, first_key: str, second_key: str,
                attributes: dict[str, tuple[str | None, str | None]], key_name: str,
                first_pk: str, second_pk: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Full outer join on the code (plus ``extra_keys``, such as the extract date).

    ``attributes`` maps each output column to its (first, second) source column; a missing side
    is None. Inputs must be unique on their key columns."""
    a = first.select(
        F.col(first_key).alias("_k"), *[F.col(k).alias(f"_a_{k}") for k in extra_keys],
        *[F.col(src).alias(f"_a_{out}") for out, (src, _) in attributes.items() if src is not None])
    b = second.select(
        F.col(second_key).alias("_k"), *[F.col(k).alias(f"_b_{k}") for k in extra_keys],
        *[F.col(src).alias(f"_b_{out}") for out, (_, src) in attributes.items() if src is not None])
    cond = a["_k"] == b["_k"]
    for k in extra_keys:
        cond = cond & (a[f"_a_{k}"] == b[f"_b_{k}"])
    a = a.withColumn("_in_a", F.lit(True))
    b = b.withColumn("_in_b", F.lit(True))
    joined = a.join(b, cond, "full_outer")
    cols = [F.coalesce(a["_k"], b["_k"]).alias(key_name)]
    cols += [F.coalesce(a[f"_a_{k}"], b[f"_b_{k}"]).alias(k) for k in extra_keys]
    for out, (sa, sb) in attributes.items():
        parts = ([a[f"_a_{out}"]] if sa is not None else []) + ([b[f"_b_{out}"]] if sb is not None else [])
        cols.append((F.coalesce(*parts) if len(parts) > 1 else parts[0]).alias(out))
    cols.append(F.when(F.col("_in_a"), a["_k"]).alias(first_pk))
    cols.append(F.when(F.col("_in_b"), b["_k"]).alias(second_pk))
    return joined.select(*cols)
