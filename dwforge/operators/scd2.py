"""Slowly changing dimensions of type 2, built from full extracts.

The state of an entity on an extract date is one row (key, date, tracked attributes, other
attributes). Extract dates are taken in ascending order. On the first date every present entity
opens a version valid from 1900-01-01. On each later date ``d`` an entity whose tracked values
differ from its open version (NULLs equal each other) closes it at ``d`` and opens a new one from
``d``; a new or returning entity opens a version from ``d``; an open entity absent on ``d``
closes at ``d``. VALID_TILL is exclusive and NULL while the version is open.

``build_versions`` does this for all extracts at once, with one window per entity (an entity has
one row per extract, so no window group is large). ``apply_extract`` applies one new extract to
an existing dimension state and gives the same versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwforge.operators.ordered import dense_number
from dwforge.session import checkpoint_dir

OPEN_FROM = dt.date(1900, 1, 1)
VALID_FROM = "VALID_FROM"
VALID_TILL = "VALID_TILL"


def same_values(cols: list[str], left: str, right: str) -> Column:
    """True when every tracked column is equal, with NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def extract_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """One row per extract date with the next extract date and the first one. The table has one
    row per extract run; it is computed once (checkpointed)."""
    d = dates.select(F.col(date_col)).distinct()
    order = Window.orderBy(date_col)
    cal = d.select(
        date_col,
        F.lead(date_col).over(order).alias("_next_extract"),
        F.lag(date_col).over(order).alias("_prev_extract"),
        F.min(date_col).over(Window.partitionBy()).alias("_first_extract"),
    )
    checkpoint_dir(cal.sparkSession)
    return cal.checkpoint(eager=True)


def build_versions(states: DataFrame, key: str, date_col: str, tracked: list[str],
                   carried: list[str] = (), dates: DataFrame | None = None) -> DataFrame:
    """All versions of every entity from its per-extract states.

    ``states`` has one row per (key, date). ``dates`` lists all extract dates (default: the dates
    in ``states``); an entity missing on one of them is absent there. ``carried`` columns are taken
    from the extract where the version opened. Output: key, tracked, carried, VALID_FROM,
    VALID_TILL."""
    cal = extract_calendar(dates if dates is not None else states, date_col)
    s = states.join(cal, date_col)
    w = Window.partitionBy(key).orderBy(date_col)
    for c in tracked:
        s = s.withColumn(f"_prev_{c}", F.lag(c).over(w))
    s = s.withColumn("_prev_date", F.lag(date_col).over(w))
    opens = (
        F.col("_prev_date").isNull()
        | (F.col("_prev_date") != F.col("_prev_extract"))
        | ~same_values(tracked, "", "_prev_")
    )
    s = s.withColumn("_version", F.sum(opens.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    attrs = F.struct(*[F.col(c) for c in list(tracked) + list(carried)])
    v = s.groupBy(key, "_version").agg(
        F.min(date_col).alias("_opened"),
        F.max(date_col).alias("_last_seen"),
        F.min_by(attrs, F.col(date_col)).alias("_attrs"),
        F.first("_first_extract").alias("_first_extract"),
    )
    v = v.join(cal.select(F.col(date_col).alias("_last_seen"), "_next_extract"), "_last_seen")
    return v.select(
        key,
        *[F.col(f"_attrs.{c}").alias(c) for c in list(tracked) + list(carried)],
        F.when(F.col("_opened") == F.col("_first_extract"), F.lit(OPEN_FROM)).otherwise(F.col("_opened")).alias(VALID_FROM),
        F.col("_next_extract").alias(VALID_TILL),
    )


def number_versions(versions: DataFrame, key: str, sk: str, start=1, partitions: int | None = None) -> DataFrame:
    """Surrogate keys: versions opened earlier get smaller keys; versions opened on the same date
    are numbered in ascending business key. Dense and independent of partitioning."""
    return dense_number(versions, [F.col(VALID_FROM).asc(), F.col(key).asc()], sk, start, partitions)


def apply_extract(previous: DataFrame, extract: DataFrame, key: str, sk: str, tracked: list[str],
                  carried: list[str], as_of: dt.date) -> DataFrame:
    """Apply one extract dated ``as_of`` to a dimension state (key, sk, tracked, carried,
    VALID_FROM, VALID_TILL; no unknown row). Closed versions and unchanged open versions keep
    their keys; new versions get keys above the previous maximum in ascending business key."""
    cols = [key, sk, *tracked, *carried, VALID_FROM, VALID_TILL]
    previous = previous.select(*cols)
    closed = previous.where(F.col(VALID_TILL).isNotNull())
    open_v = previous.where(F.col(VALID_TILL).isNull())
    o = open_v.select(F.col(key).alias("_k"), F.col(sk), *[F.col(c).alias(f"_o_{c}") for c in tracked + carried],
                      F.col(VALID_FROM).alias("_o_from"))
    n = extract.select(F.col(key).alias("_nk"), *[F.col(c).alias(f"_n_{c}") for c in tracked + carried])
    j = o.join(n, o["_k"] == n["_nk"], "full_outer")
    unchanged = F.col("_k").isNotNull() & F.col("_nk").isNotNull() & same_values(tracked, "_o_", "_n_")
    as_of_lit = F.lit(as_of)
    kept = j.where(F.col("_k").isNotNull()).select(
        F.col("_k").alias(key), F.col(sk), *[F.col(f"_o_{c}").alias(c) for c in tracked + carried],
        F.col("_o_from").alias(VALID_FROM),
        F.when(unchanged, F.lit(None).cast("date")).otherwise(as_of_lit).alias(VALID_TILL))
    first_load = previous.limit(1).count() == 0
    opened = j.where(F.col("_nk").isNotNull() & ~unchanged).select(
        F.col("_nk").alias(key), *[F.col(f"_n_{c}").alias(c) for c in tracked + carried],
        F.lit(OPEN_FROM if first_load else as_of).alias(VALID_FROM),
        F.lit(None).cast("date").alias(VALID_TILL))
    start = previous.select(F.coalesce(F.max(sk), F.lit(0)) + 1).scalar()
    opened = dense_number(opened, [F.col(key).asc()], sk, start)
    return closed.unionByName(kept).unionByName(opened.select(*cols))


def insert_extract(previous: DataFrame, states: DataFrame, dates: DataFrame, key: str, sk: str, tracked: list[str],
                   carried: list[str], date_col: str, late: dt.date) -> DataFrame:
    """Fit an extract into a dimension state (as for ``apply_extract``) that was built without it, though
    later ones have been applied. ``states`` and ``dates`` are those of all extracts, this one included.

    Only entities that were not as the state says on that date are built anew. Each of their versions
    keeps its key: it goes to the new version that is valid on the date at which the old one opened. Versions
    without an old one get keys above the maximum, by opening date, then business key."""
    cols = [key, sk, *tracked, *carried, VALID_FROM, VALID_TILL]
    previous, values = previous.select(*cols), [*tracked, *carried]
    then = previous.where((F.col(VALID_FROM) <= F.lit(late)) & (F.col(VALID_TILL).isNull() | (F.col(VALID_TILL) > F.lit(late))))
    said = then.select(F.col(key).alias("_k"), *(F.col(c).alias(f"_o_{c}") for c in values))
    found = states.where(F.col(date_col) == F.lit(late)).select(F.col(key).alias("_nk"), *(F.col(c).alias(f"_n_{c}") for c in values))
    both = said.join(found, said["_k"] == found["_nk"], "full_outer")
    as_said = F.col("_k").isNotNull() & F.col("_nk").isNotNull() & same_values(values, "_o_", "_n_")
    checkpoint_dir(previous.sparkSession)
    changed = both.where(~as_said).select(F.coalesce("_k", "_nk").alias(key)).checkpoint(eager=True)

    # versions valid from the start opened with the earliest extract that the state was built from
    earliest = dates.where(F.col(date_col) != F.lit(late)).agg(F.min(date_col)).first()[0]
    old = previous.join(changed, key, "left_semi").select(
        F.col(key).alias("_k"), sk, F.when(F.col(VALID_FROM) == F.lit(OPEN_FROM), F.lit(earliest)).otherwise(F.col(VALID_FROM)).alias("_opened"))
    new = build_versions(states.join(changed, key, "left_semi"), key, date_col, tracked, carried, dates)
    keyed = new.join(old, (F.col(key) == F.col("_k")) & (F.col(VALID_FROM) <= F.col("_opened"))
                     & (F.col(VALID_TILL).isNull() | (F.col("_opened") < F.col(VALID_TILL))), "left")
    start = previous.select(F.coalesce(F.max(sk), F.lit(0)) + 1).scalar()
    opened = dense_number(keyed.where(F.col(sk).isNull()).drop(sk), [F.col(VALID_FROM).asc(), F.col(key).asc()], sk, start)
    return (previous.join(changed, key, "left_anti").select(*cols).unionByName(keyed.where(F.col(sk).isNotNull()).select(*cols))
            .unionByName(opened.select(*cols)))
