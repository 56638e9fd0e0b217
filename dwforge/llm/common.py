"""Shared steps: written intermediate tables, bounded text batches and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.session import checkpoint_dir


def written(df: DataFrame, name: str, steps: Steps | None = None) -> DataFrame:
    """The rows of ``df``, written once as Parquet under the shared checkpoint folder and read
    back. Later steps start from the files, so a lost executor costs only its own tasks. Files that
    belong to ``steps`` go when these are removed; others stay, as their reader may be lazy."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    if steps is not None:
        steps.paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Intermediate tables of one operator, removed once a later table holds all that is still needed."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def remove(self) -> None:
        for path in map(self.spark._jvm.org.apache.hadoop.fs.Path, self.paths):
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.paths.clear()


def text_batches(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most`` bytes of ``column`` each, one row at least, so
    that memory follows neither the batch size nor its longest rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the undirected
    ``edges`` (``a``, ``b``; nulls link nothing). Nodes without an edge to another are absent.

    Alternates two contractions until nothing changes: every link is moved from a node's parent
    to that parent's smallest parent, then a node's other parents are hung under its smallest
    one. Minima are combined before each shuffle and the joins may be split on hot nodes, so a
    node with very many links is no bottleneck; the number of steps grows with the logarithm of
    the longest path."""

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy(F.col("node").alias("of")).agg(F.min("parent").alias("low"))

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first())

    steps = Steps(edges.sparkSession)
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "links", steps)
    before = state(links)
    while before[0]:
        low = smallest(links)
        raised = written(
            links.join(low, links["parent"] == low["of"], "left")
            .select("node", F.coalesce("low", "parent").alias("parent")).distinct(), "links", steps)
        low, done, steps = smallest(raised), steps, Steps(edges.sparkSession)
        links = written(
            raised.join(low, raised["node"] == low["of"])
            .select(F.when(F.col("parent") == F.col("low"), F.col("node")).otherwise(F.col("parent")).alias("node"),
                    F.col("low").alias("parent")).distinct(), "links", steps)
        done.remove()
        after = state(links)
        if after == before:
            break
        before = after
    found = links.select("node", F.col("parent").alias("component"))
    return found.union(found.select("component", "component").distinct())
