"""The prefix trie of conversations, some of which start with the first turns of another one.

A sequence of turns has a fingerprint that can be combined: from those of two sequences follows that
of one after the other, and from those of a sequence and its beginning that of the rest. So a
conversation that goes on from another's beginning gets its prefixes' fingerprints from the two,
and no text is copied or read again. Equal fingerprints are then verified by the turns' digests and
the fingerprints before them; if two different prefixes share one, all are made anew with another
multiplier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwforge.llm.common import written
from dwforge.operators.ordered import range_partitioned

#: Fingerprints are numbers below this prime: the digest of the first turn times the multiplier,
#: plus that of the second, all times the multiplier, and so on.
MODULUS = 2**107 - 1
NUMBER = pa.decimal128(38, 0)
NUMBER_SQL = "decimal(38,0)"


def multiplier_of(k: int) -> int:
    """The k-th multiplier to try: any number will do."""
    return int.from_bytes(hashlib.sha256(str(k).encode()).digest()[:13])


def numbers(column: pa.Array) -> list[int]:
    raw = column.buffers()[1]
    at = 16 * column.offset
    return [int.from_bytes(raw[k:k + 16], "little") for k in range(at, at + 16 * len(column), 16)]


def column_of(values: list[int]) -> pa.Array:
    return pa.Array.from_buffers(NUMBER, len(values), [None, pa.py_buffer(b"".join(v.to_bytes(16, "little") for v in values))])


def then(first: int, second: int, length: int, multiplier: int) -> int:
    """The fingerprint of one sequence followed by another one of ``length`` turns."""
    return (first * pow(multiplier, length, MODULUS) + second) % MODULUS


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, with the digest of role and text and the text's bytes in their place."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)  # no two turns give the same
    digest = F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, 13)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    return range_partitioned(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]).drop("turn", "role", "_idx")


def prefixes(placed: DataFrame, multiplier: int) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``prefix`` (the fingerprint up to there), ``ref`` (the turn's own)
    and ``n_bytes`` for each turn.

    Each task works through its stretch of the order. A conversation may go on over several
    stretches, so the fingerprint of what each stretch ends with is found first; these are as many
    as there are tasks, and tell every task what its first conversation has behind it."""
    id_type = placed.schema["conv_id"].dataType.simpleString()

    def follow(batches: Iterator[pa.RecordBatch], behind: dict[int, tuple]) -> Iterator[tuple]:
        at = None
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, place, prefix = at or behind.get(batch.column("_part")[0].as_py(), (None, 0, 0))
            places, values, refs = [], [], [1 + int.from_bytes(d) for d in batch.column("digest").to_pylist()]
            for c, ref in zip(batch.column("conv_id").to_pylist(), refs):
                conv, place, prefix = (c, place + 1, prefix) if c == conv else (c, 1, 0)
                prefix = (prefix * multiplier + ref) % MODULUS
                places.append(place)
                values.append(prefix)
            at = conv, place, prefix
            yield batch, places, values, refs

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, end = 0, None
        for batch, places, values, _ in follow(batches, {}):
            rows += len(places)
            end = batch.column("_part")[-1].as_py(), batch.column("conv_id")[-1].as_py(), places[-1], values[-1]
        if end:
            part, conv, place, value = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([conv], batch.schema.field("conv_id").type), pa.array([place]), column_of([value]),
                 pa.array([place == rows])], ["part", "conv_id", "place", "prefix", "whole"])

    behind, conv, place, prefix = {}, None, 0, 0
    stretches = placed.mapInArrow(last, f"part int, conv_id {id_type}, place long, prefix {NUMBER_SQL}, whole boolean").collect()
    for s in sorted(stretches, key=lambda s: s.part):
        behind[s.part] = conv, place, prefix
        go_on = s.whole and s.conv_id == conv
        place, prefix = (place + s.place, then(prefix, int(s.prefix), s.place, multiplier)) if go_on else (s.place, int(s.prefix))
        conv = s.conv_id

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, places, values, refs in follow(batches, behind):
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(places), column_of(values), column_of(refs), batch.column("n_bytes")],
                ["conv_id", "place", "prefix", "ref", "n_bytes"])

    return written(placed.mapInArrow(each, f"conv_id {id_type}, place long, prefix {NUMBER_SQL}, ref {NUMBER_SQL}, n_bytes long"), "prefixes")


def memberships(own: DataFrame, heads: DataFrame, multiplier: int) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` and ``parent`` (fingerprints), ``ref`` and ``n_bytes`` for each turn of
    each rebuilt conversation, and one row of depth 0 for each conversation."""
    h = heads.select(F.col("conv_id").alias("of"), "base_id", "head")
    borrowed = own.join(h, (own["conv_id"] == h["base_id"]) & (own["place"] <= h["head"])).select(
        F.col("of").alias("conv_id"), F.col("place").alias("depth"), "prefix", "ref", "n_bytes")
    kept = own.join(h, (own["conv_id"] == h["of"]) & (own["place"] >= h["head"])).select("conv_id", "place", "head", "prefix", "ref", "n_bytes")
    joints = borrowed.select("conv_id", "depth", "prefix", F.lit(None).cast(NUMBER_SQL).alias("cut")).union(
        kept.where("place = head").select("conv_id", F.lit(None), F.lit(None), "prefix")
    ).groupBy("conv_id").agg(F.max("depth").alias("start"), F.max_by("prefix", "depth").alias("before"), F.max("cut").alias("cut"))
    zero = F.lit(0).cast(NUMBER_SQL)
    rest = kept.where("place > head").join(joints, "conv_id", "left").select(
        "conv_id", (F.coalesce("start", F.lit(0)) + F.col("place") - F.col("head")).alias("depth"), "prefix", "ref", "n_bytes",
        F.coalesce("before", zero).alias("before"), F.coalesce("cut", zero).alias("cut"), (F.col("place") - F.col("head")).alias("length"))
    rows = borrowed.withColumns({"before": zero, "cut": zero, "length": F.lit(0).cast("long")}).unionByName(rest)
    back = pow(multiplier, -1, MODULUS)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = numbers(batch.column("ref"))
            # what follows the cut is the prefix less the part before the cut; it goes after another beginning
            nodes = [p if b == c else then((b - c) % MODULUS, p, n, multiplier) for p, b, c, n in zip(
                *(numbers(batch.column(k)) for k in ("prefix", "before", "cut")), batch.column("length").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), column_of(nodes), column_of([(n - r) * back % MODULUS for n, r in zip(nodes, refs)]),
                 batch.column("ref"), batch.column("n_bytes")], ["conv_id", "depth", "node", "parent", "ref", "n_bytes"])

    id_type = own.schema["conv_id"].dataType.simpleString()
    found = rows.mapInArrow(combine, f"conv_id {id_type}, depth long, node {NUMBER_SQL}, parent {NUMBER_SQL}, ref {NUMBER_SQL}, n_bytes long")
    return written(found.union(heads.select("conv_id", F.lit(0), zero, F.lit(None), F.lit(None), F.lit(0))), "memberships")


def sums_before(rows: DataFrame, order: list, values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` (whole numbers) replaced by its sum over all rows before."""
    placed = range_partitioned(rows, order)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(values, 0)
        for batch in batches:
            for v in values:
                own = batch.column(v).to_numpy()
                upto = total[v] + np.cumsum(own)
                at = batch.schema.get_field_index(v)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(upto - own))
                total[v] = int(upto[-1]) if len(upto) else total[v]
            yield batch

    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    offsets = placed.groupBy("_part").agg(*(F.sum(v).alias(v) for v in values)).select(
        "_part", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    return placed.mapInArrow(add_up, placed.schema).join(F.broadcast(offsets), "_part").withColumns(
        {v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns)


def prefix_trie(turns: DataFrame, heads: DataFrame, multipliers: Iterable[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn`` (its order; null comes first, ties go by role and text digest),
    ``role`` and ``text`` (null counts as empty). ``heads`` has a row for each conversation: it
    consists of the first ``head`` turns of conversation ``base_id`` (all if there are fewer, none if it is
    absent), then of its own turns after the first ``head``. Turns without a conversation are left out,
    repeated turns are turns of their own, other columns are ignored.

    A node is a distinct sequence of the first ``depth`` turns of a conversation, its members; depth 0 is
    the root. Nodes: ``node`` (fingerprint, unique with ``depth``), ``depth``, ``conv_id`` (smallest
    member), ``parent_conv_id`` (the parent's; null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children from here down) and ``saved_bytes``: how many bytes of text from here down need
    not be stored, or computed, once more. Ends: ``conv_id``, ``node``, ``depth``. No conversations: no rows.

    Sums over subtrees take no walk down the tree. The nodes with the same smallest member form a
    chain. What hangs below a node is all chains of its members, less what its own chain has above it."""
    placed = ordered_turns(turns)
    for multiplier in multipliers or map(multiplier_of, count()):
        members = memberships(prefixes(placed, multiplier), heads, multiplier)
        nodes = written(members.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.max("parent").alias("parent"),
            (F.min("ref").eqNullSafe(F.max("ref")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("verified")), "nodes")
        if nodes.where(~F.col("verified")).isEmpty():
            break
    else:
        raise ValueError("different prefixes share a fingerprint under every multiplier")

    below = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = written(nodes.join(below, ["depth", "node"], "left").select(
        "conv_id", "depth", "node", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "nodes")
    above = sums_before(own, [F.col("conv_id"), F.col("depth")], ["leaves", "saved"])
    tops = above.groupBy("conv_id").agg(F.min("leaves").alias("first_leaves"), F.min("saved").alias("first_saved"))
    chains = own.groupBy("conv_id").agg(F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved"))
    hanging = members.select("conv_id", "depth", "node").join(chains, "conv_id").groupBy("depth", "node").agg(
        F.sum("all_leaves").alias("all_leaves"), F.sum("all_saved").alias("all_saved"))
    parents = own.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = above.join(tops, "conv_id").join(hanging, ["depth", "node"]).join(parents, ["depth", "parent"], "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.col("leaves") + F.col("first_leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved") + F.col("first_saved")).alias("saved_bytes"))
    return found, members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))


def id_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` and ``depth`` of ``ends``, the SHA-256 of its conversations' ids in ascending order,
    joined by commas. Tasks join the ids of their stretch of the order to pieces; one task per node then
    only reads these, one after the other, and holds none."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("depth", "node", "conv_id")]
            depths, nodes, ids = columns[0].to_numpy(), numbers(columns[1]), columns[2].to_pylist()
            cut = [k for k in range(len(ids)) if not k or depths[k] != depths[k - 1] or nodes[k] != nodes[k - 1]]
            joined = [",".join(map(str, ids[a:b])) for a, b in zip(cut, [*cut[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(cut, pa.int64())) for c in columns), pa.array(joined, pa.string())],
                                             ["depth", "node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(zip(batch.column("depth").to_pylist(), numbers(batch.column("node"))), batch.column("ids").to_pylist()):
                if key != now:
                    done += [(*now, state.hexdigest())] if now else []
                    now, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield rows_of(done)
        yield rows_of([(*now, state.hexdigest())] if now else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.int64()), column_of([d[1] for d in done]), pa.array([d[2] for d in done], pa.string())],
            ["depth", "node", "sha256"])

    id_type = ends.schema["conv_id"].dataType.simpleString()
    joined = ends.select("depth", "node", "conv_id").repartitionByRange("depth", "node", "conv_id").sortWithinPartitions(
        "depth", "node", "conv_id").mapInArrow(pieces, f"depth long, node {NUMBER_SQL}, first {id_type}, ids string")
    return joined.repartition("depth", "node").sortWithinPartitions("depth", "node", "first").mapInArrow(
        digests, f"depth long, node {NUMBER_SQL}, sha256 string")
