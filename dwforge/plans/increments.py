"""Adding newly arrived orders to the published order fact.

The fact is partitioned by order year. A delivery adds a folder to each year that its rows belong to and
publishes them together with the folders already there, so its cost follows the delivery, not the
history. A year with many folders is written anew as one. Lines may arrive before their order: they get a fact row
without header fields in the partition without a year, and are kept in a table of waiting
lines with their prices in cents. When the order arrives, the line moves to its year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dwforge.operators.publish import NULL_PARTITION, VersionedStore, folders
from dwforge.plans.facts import ORDER_FACT_COLUMNS, keyed_headers, keyed_lines, with_cents, with_measures

FACT, WAITING, GROUP = "order_details", "waiting_order_lines", "order_fact"
#: A year with so many folders is written anew when rows are added to it.
MOST_FOLDERS = 16


def headers_of(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The headers that ``lines`` name. Order numbers rise with arrival, so their range lets Parquet skip
    most of a long history before the join."""
    named = lines.select("ORDER_NUMBER").where(F.col("ORDER_NUMBER").isNotNull()).distinct()
    ends = named.agg(F.min("ORDER_NUMBER").alias("first"), F.max("ORDER_NUMBER").alias("last")).first() or Row(first=None, last=None)
    return headers.where(F.col("ORDER_NUMBER").between(ends["first"], ends["last"])).join(named, "ORDER_NUMBER", "left_semi")


def add_orders(store: VersionedStore, lines: DataFrame, headers: DataFrame, known_headers: DataFrame,
               site_dim: DataFrame, rep_dim: DataFrame) -> DataFrame:
    """Add delivered ``lines`` and ``headers`` to the order fact in ``store`` and return the fact.

    ``known_headers`` are those that arrived earlier. A line gets one fact row, however often it is
    delivered; rows already there stay as they are, except for waiting lines whose order arrives. A
    delivery with nothing new publishes nothing. The previous fact stays readable until the new version
    is complete; if another delivery is published meanwhile, ``Superseded`` is raised and this one can
    simply be added again."""
    before = store.version()
    current = store.current(before)
    fact, waiting = store.read(FACT, current), store.read(WAITING, current)
    run = store.new_run()
    old = {} if fact is None else {name: folders({name: place}) for name, place in before.tables[FACT]["parts"].items() if name}
    lines = with_cents(lines)
    waiting = lines.limit(0) if waiting is None else with_cents(waiting)
    orders = headers.select("ORDER_NUMBER").distinct()
    moved = waiting.join(orders, "ORDER_NUMBER", "left_semi")
    arrived = known_headers.unionByName(headers).dropDuplicates(["ORDER_NUMBER"])
    keyed = store.load(store.write(keyed_headers(headers_of(lines.unionByName(moved), arrived), site_dim, rep_dim), "delivered_orders", run))

    def years(dates: DataFrame) -> set[str]:
        """The partitions that the dates belong to: a handful, whatever the number of rows."""
        found = dates.select(F.year("ORDER_DATE")).distinct().collect()
        return {f"ORDER_YEAR={NULL_PARTITION if r[0] is None else r[0]}" for r in found}

    def stored(names: set[str]) -> DataFrame | None:
        paths = [path for name in sorted(names) for path in old.get(name, [])]
        return store.load(paths) if paths else None

    # a line that was delivered before is in its year, or without one if its order hadn't come
    undated = f"ORDER_YEAR={NULL_PARTITION}"
    fresh, seen = lines.dropDuplicates(["ORDER_DETAIL_CODE"]), stored(years(keyed) | {undated})
    if seen is not None:
        fresh = fresh.join(seen.select(F.col("ORDER_CODE").alias("ORDER_DETAIL_CODE")), "ORDER_DETAIL_CODE", "left_anti")
    rows = keyed_lines(fresh.withColumn("WAITED", F.lit(False)).unionByName(moved.withColumn("WAITED", F.lit(True))),
                       keyed.withColumn("ARRIVED", F.lit(True)), ["WAITED", "ARRIVED"])
    new = store.load(store.write(rows, "new_lines", run))
    touched = years(new)
    if not touched and fact is not None:
        store.discard_unpublished()
        return fact

    left = new.where("WAITED").select("ORDER_CODE")
    anew = {name for name in touched if len(old.get(name, [])) >= MOST_FOLDERS} | (set() if left.isEmpty() else {undated})
    kept = stored(anew)
    rows = new.drop("WAITED", "ARRIVED", "ORDER_NUMBER")
    if kept is not None:
        rows = rows.unionByName(kept.join(left, "ORDER_CODE", "left_anti").select(*rows.columns))
    path = store.write(rows, FACT, run, ["ORDER_YEAR"], with_measures)
    added = store.parts(path)
    parts = {name: ([] if name in anew else old.get(name, [])) + ([added[name]] if name in added else []) for name in old | added}
    parts = {name: place for name, place in parts.items() if place}

    late = new.where("ORDER_NUMBER is not null and ARRIVED is null").withColumnRenamed("ORDER_CODE", "ORDER_DETAIL_CODE").select(*lines.columns)
    still = waiting.join(orders, "ORDER_NUMBER", "left_anti")
    store.publish(GROUP, {FACT: parts or path, WAITING: store.write(still.unionByName(late), WAITING, run)}, run, since=before)
    store.discard_unpublished()
    return store.read(FACT).select(*ORDER_FACT_COLUMNS)
