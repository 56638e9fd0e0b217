"""Near-duplicate embeddings: sorted passes over random projections, then exact link counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import connected_components, written

COSINE = 0.9
#: Each pass orders the vectors anew and compares each with the WINDOW after it.
WINDOW = 256
#: The chance that a pair at the linking angle is compared in some pass, whatever the table's size.
RECALL = 0.995
#: So many passes are made at least, and so many share one shuffle at most.
LEAST = 12
SHARED = 16
#: Vectors compared at a time where a group has to be compared throughout.
BLOCK = 1024


def units(vectors: list | np.ndarray) -> np.ndarray:
    """Vectors of one length scaled to length one, in double precision."""
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of ``n`` over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def passes_needed(rows: int, window: int) -> int:
    """How many passes compare a pair at the linking angle with a chance of RECALL.

    One random projection gives both vectors of such a pair the same sign with a chance of one less the
    angle's share of a half turn. They stand within a window if about log2(rows / window) leading signs
    agree, as long as the vectors are spread evenly."""
    signs = max(0.0, math.log2(max(rows, 1) / window))
    meet = (1 - math.acos(COSINE) / math.pi) ** signs
    return max(LEAST, math.ceil(math.log(1 - RECALL) / math.log1p(-meet))) if meet < 1 else LEAST


def projection_keys(vectors: DataFrame, passes: range) -> DataFrame:
    """Each vector once per pass, with 62 signs of random projections as a sort key."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector")
            sizes = x.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                unit = units(rows.column("vector").to_pylist())
                for number in passes:
                    planes = np.random.default_rng([number, size]).standard_normal((size, 62))
                    key = (unit @ planes > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), number), pa.int32()), pa.array(np.full(len(key), size), pa.int32()), pa.array(key),
                         rows.column("first"), rows.column("vector")], ["pass", "size", "key", "first", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("first", "vector").mapInArrow(
        project, f"pass int, size int, key long, first {kinds['first']}, vector {kinds['vector']}")


def near_links(table: pa.Table, window: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Links between similar vectors of one pass and size that stand within a window in ``table``; only as
    many as connect the same vectors."""
    which = table.column("pass").to_numpy().astype(np.int64) << 32 | table.column("size").to_numpy()
    first = table.column("first").combine_chunks()
    for part in np.unique(which):
        rows = np.flatnonzero(which == part)
        vectors = table.column("vector").take(pa.array(rows)).combine_chunks()
        unit = units(vectors.flatten().to_numpy().reshape(len(rows), -1))
        a, b = [], []
        for i in range(0, len(rows), window):
            near = unit[i : i + window] @ unit[i : i + 2 * window].T >= COSINE
            x, y = np.nonzero(near)
            ahead = (y > x) & (y <= x + window)
            a.append(x[ahead] + i)
            b.append(y[ahead] + i)
        root = roots(len(rows), np.concatenate(a), np.concatenate(b))
        moved = np.flatnonzero(root != np.arange(len(rows)))
        yield first.take(pa.array(rows[moved])), first.take(pa.array(rows[root[moved]]))


def window_links(vectors: DataFrame, passes: range, window: int) -> DataFrame:
    """Links ``a``, ``b`` between vectors found similar in ``passes``.

    Each task compares a stretch of the order. It also hands on the rows within a window of the
    stretch's ends, and these are compared again around each border."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = ["pass", "size", "first", "vector"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, tail = TaskContext.get().partitionId(), 0, None

        def ends(rows: pa.Table, at: int) -> Iterator[pa.RecordBatch]:
            for batch in rows.combine_chunks().to_batches():
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first"), pa.nulls(n, batch.schema.field("first").type), pa.array(np.full(n, task), pa.int32()),
                     pa.array(np.arange(at, at + n), pa.int64()), *(batch.column(c) for c in ("pass", "size", "vector"))], names)

        names = ["a", "b", "task", "at", "pass", "size", "vector"]
        for batch in batches:
            if not batch.num_rows:
                continue
            own = pa.Table.from_batches([batch])
            if seen < window:
                yield from ends(own.slice(0, window - seen), seen)
            table = pa.concat_tables([tail, own]) if tail else own
            for a, b in near_links(table, window):
                yield pa.RecordBatch.from_arrays(
                    [a, b, *(pa.nulls(len(a), t) for t in (pa.int32(), pa.int64(), pa.int32(), pa.int32(), batch.schema.field("vector").type))], names)
            seen += batch.num_rows
            tail = table.slice(max(0, table.num_rows - window)).combine_chunks()
        if seen > window:
            last = min(window, seen - window)  # the others are among the first
            yield from ends(tail.slice(tail.num_rows - last), seen - last)

    order = ["pass", "size", "key", "first"]
    found = written(projection_keys(vectors, passes).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, f"a {kinds['first']}, b {kinds['first']}, task int, at long, pass int, size int, vector {kinds['vector']}"), "stretches")
    links = found.where("b is not null").select("a", "b")
    rows = {r["task"]: r["rows"] for r in found.where("b is null").groupBy("task").agg((F.max("at") + 1).alias("rows")).collect()}
    if len(rows) < 2:
        return links.distinct()
    starts = np.zeros(max(rows) + 2, np.int64)
    for task, count in rows.items():
        starts[task + 1] = count
    starts = np.cumsum(starts)
    borders = np.unique(starts)[1:-1]

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every border that it is within a window of."""
        for batch in batches:
            at = starts[batch.column("task").to_numpy()] + batch.column("at").to_numpy()
            low, high = (np.searchsorted(borders, at + d, "right") for d in (-window, window))
            of = np.repeat(np.arange(len(at)), high - low)
            border = np.arange(len(of)) - np.repeat(np.cumsum(high - low) - high, high - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(border, pa.int64()), pa.array(at[of]), *(batch.column(c).take(pa.array(of)) for c in placed)], ["border", "at", *placed])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([pa.RecordBatch.from_struct_array(batch.column("rows").flatten())])
            bounds = np.r_[0, np.cumsum(batch.column("rows").value_lengths().to_numpy())]
            for start, end in zip(bounds, bounds[1:]):
                for a, b in near_links(rows.slice(start, end - start), window):
                    yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    near = found.where("b is null").withColumnRenamed("a", "first").select("task", "at", *placed).mapInArrow(
        around, f"border long, at long, pass int, size int, first {kinds['first']}, vector {kinds['vector']}")
    grouped = near.groupBy("border").agg(F.array_sort(F.collect_list(F.struct("at", *placed))).alias("rows")).select("rows")
    return links.union(grouped.mapInArrow(across, f"a {kinds['first']}, b {kinds['first']}")).distinct()


def group_links(members: DataFrame, block: int) -> DataFrame:
    """``first`` and ``links``: the number of rows other than its own copies that each vector of a
    group is linked to. ``members``: ``component``, ``first``, ``copies``, ``vector``.

    Vectors within half the linking angle of the group's first one are all linked to each other, so
    these are counted without comparing. Only the others are compared with the whole group, block by
    block, and only sums leave a task."""
    kind = members.schema["first"].dataType.simpleString()
    leaders = members.where("first = component").select("component", F.col("vector").alias("leader"))
    half = math.cos(math.acos(COSINE) / 2) + 1e-9

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = [float(np.dot(*units([v, w]))) for v, w in zip(batch.column("vector").to_pylist(), batch.column("leader").to_pylist())]
            at = batch.schema.get_field_index("leader")
            yield batch.set_column(at, "core", pa.array([c >= half for c in cosine], pa.bool_()))

    schema = f"component {kind}, first {kind}, copies long, vector {members.schema['vector'].dataType.simpleString()}, core boolean"
    placed = written(members.join(leaders, "component").select("component", "first", "copies", "vector", "leader").mapInArrow(split, schema), "members")
    sums = placed.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_rows"), F.count("*").alias("size"), F.count_if(~F.col("core")).alias("rim"))
    inside = placed.where("core").join(sums, "component").select("first", (F.col("core_rows") - F.col("copies")).alias("links"))

    def blocks(rows: DataFrame, size: str, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("first"), F.ceil(F.col(size) / block))
        return rows.groupBy("component", number.alias(f"{name}_block")).agg(F.collect_list(F.struct("first", "copies", "vector", "core")).alias(name))

    mixed = placed.join(sums.where("rim > 0"), "component")
    pairs = blocks(mixed.where("not core"), "rim", "rim").join(blocks(mixed, "size", "all"), "component").select("rim", "all")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rim, every in zip(batch.column("rim"), batch.column("all")):
                rim, every = rim.as_py(), every.as_py()
                near = units([r["vector"] for r in rim]) @ units([r["vector"] for r in every]).T >= COSINE
                near &= np.array([[r["first"]] for r in rim]) != np.array([r["first"] for r in every])
                core = np.array([r["core"] for r in every])
                firsts = [r["first"] for r in rim] + [r["first"] for r in every if r["core"]]
                links = np.r_[near @ np.array([r["copies"] for r in every]), np.array([r["copies"] for r in rim]) @ near[:, core]]
                yield pa.RecordBatch.from_pydict({"first": firsts, "links": links}, pa.schema([("first", batch.schema.field("rim").type.value_type.field("first").type), ("links", pa.int64())]))

    compared = pairs.mapInArrow(count, f"first {kind}, links long")
    return inside.union(compared).groupBy("first").agg(F.sum("links").alias("links"))


def similar_vectors(rows: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """One row per row of ``rows`` (``vec_id``, ``embedding``): ``n_links``, the number of other rows
    with a cosine of at least COSINE; ``component_id``, the smallest id reachable over links; and
    ``kept``, whether that is its own.

    Equal vectors are handled as one. In each pass, vectors are ordered by the signs of random
    projections, so that similar ones tend to stand close, and compared within a bounded window;
    found groups are joined across passes and links counted exactly within them. Only a link that no
    pass brings together, nor any chain of links, can be missed; the number of passes grows with the
    table, so that this stays as rare as RECALL says. Vectors that are null, empty, zero, or hold a null, a NaN or an infinity link with nothing, nor do vectors
    of different lengths. A null id is carried along; other columns are ignored."""
    finite = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    good = rows.select("vec_id", F.when(F.coalesce(finite, F.lit(False)), F.col("embedding")).alias("vector"))
    distinct = written(
        good.where("vector is not null and vec_id is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
        "vectors")
    passes = passes_needed(distinct.count(), window)
    rounds = -(-passes // SHARED)
    bounds = [passes * i // rounds for i in range(rounds + 1)]
    links = reduce(DataFrame.union, [window_links(distinct, range(a, b), window) for a, b in zip(bounds, bounds[1:])])
    groups = connected_components(links)
    members = distinct.join(groups, distinct["first"] == groups["node"]).select("component", "first", "copies", "vector")
    links = group_links(members, block)
    known = distinct.join(groups, distinct["first"] == groups["node"], "left").join(links, "first", "left").select(
        F.col("vector").alias("_vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return good.join(known, (F.col("vector") == F.col("_vector")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
