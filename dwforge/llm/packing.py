"""Packing of tokenized documents into training sequences by best fit, in a tree of rounds."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from dwforge.llm.common import Steps, text_batches, written

CAPACITY = 2048
END = 0
BATCH_BYTES = 4 << 20
VOCABULARY = "byte_bpe_50k.json"
#: Pieces or bins packed together in one task.
LOCAL = 50_000
#: A bin with fewer free tokens than this is full.
SLACK = 8

#: How the vocabulary splits text before merging; possessive, so that long runs take linear time.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in a ``tokenizers`` file, run by the faster library; both give
    the same ids, special tokens written in the text included."""
    source = Tokenizer.from_file(path)
    special = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(letters[c] for c in token): i for token, i in source.get_vocab().items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """The pieces to pack: ``doc_id``, ``piece``, ``start``, ``length`` and the CRC-32 of the ids as
    little-endian 32-bit numbers, with the ids themselves, as bytes (``with_numbers``), if asked for.

    A document is its ids and an end id. One of more than CAPACITY ids is cut so that all pieces but
    the first are full. A null text is an empty one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        kind = id_type(encode)
        for batch in text_batches(batches, "text", BATCH_BYTES):
            rows, chunks = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode.encode(text or "", allowed_special="all"), END], "<u4")
                stops = range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)
                for piece, stop in enumerate(stops):
                    part = ids[max(0, stop - CAPACITY) if piece else 0 : stop]
                    rows.append((i, piece, stop - len(part), len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        chunks.append(part)
            of, *numbers = map(np.array, zip(*rows))
            arrays = [batch.column("doc_id").take(pa.array(of)), pa.array(numbers[0], pa.int32()), *(pa.array(n, pa.int64()) for n in numbers[1:])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array([c.astype(kind).tobytes() for c in chunks], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
        + ", ids binary" * with_ids)


def id_type(vocabulary: tiktoken.Encoding) -> str:
    """The smallest numbers that hold all ids: ids are most of what is written and shuffled."""
    return "<u2" if vocabulary.max_token_value < 1 << 16 else "<u4"


def with_numbers(pieces: DataFrame, vocabulary: str) -> DataFrame:
    """``pieces`` with their ``ids`` as arrays of numbers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype(id_type(encoder(vocabulary)))
        for batch in batches:
            at, ids = batch.schema.get_field_index("ids"), batch.column("ids")
            flat = np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int32)
            ends = np.cumsum(pc.binary_length(ids).to_numpy()) // kind.itemsize
            arrays = batch.columns
            arrays[at] = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)

    return pieces.mapInArrow(unpack, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())) if f.name == "ids" else f for f in pieces.schema]))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Packs items, longest first, each into the bin that it leaves fullest. Returns the items' numbers
    by bin. The free room of open bins is a bit set, so an item takes constant time."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        left = room - lengths[i]
        if not by_room[left]:
            rooms |= 1 << left
        by_room[left].append(at)
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, local: int = LOCAL) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) and for each its ``sequence_id`` and
    ``offset`` there; sequences have no gaps and hold ``capacity`` tokens at most.

    Every round deals the items over tasks of about ``local`` items at random, and each task packs
    its own by best fit. Bins that are nearly full, or too full for the smallest bin left, are done;
    the others are the next round's items, dealt over fewer tasks. It ends with a round in a single
    task or one that merges nothing: after best fit, at most one bin of a task is less than half
    full, so what is left open is about a bin for each task."""
    member = T.StructType([f for f in pieces.schema if f.name != "length"] + [T.StructField("length", T.LongType())])
    steps = Steps(pieces.sparkSession)
    items = written(pieces.select(F.col("length").cast("long").alias("fill"), F.array(F.struct(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in member))).alias("members")), "bins", steps)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        fills, members = table.column("fill").to_pylist(), table.column("members").combine_chunks()
        bins = best_fit(fills, capacity)
        order = members.take(pa.array([i for b in bins for i in b]))
        sizes = order.value_lengths().to_numpy()
        ends = np.cumsum([len(b) for b in bins])
        offsets = np.r_[0, np.cumsum(sizes)][np.r_[0, ends]]
        whole = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), order.flatten())
        yield pa.RecordBatch.from_arrays([pa.array([sum(fills[i] for i in b) for b in bins], pa.int64()), whole], ["fill", "members"])

    done, count = [], items.count()
    while count:
        tasks = -(-count // local)
        dealt = items.repartition(tasks, F.xxhash64("members", F.lit(len(done)))) if tasks > 1 else items.coalesce(1)
        bins = written(dealt.mapInArrow(merge, items.schema), "bins", steps)
        after, least = bins.agg(F.count("*"), F.min("fill")).first()
        last = tasks == 1 or after == count
        is_open = (F.col("fill") <= capacity - max(SLACK, least)) & F.lit(not last)
        done.append(bins.where(~is_open))
        items = bins.where(is_open)
        count = items.count()
    packed = items.where("false")
    for bins in done:
        packed = packed.union(bins)
    packed = written(packed.select(F.monotonically_increasing_id().alias("sequence_id"), "members"), "sequences")
    steps.remove()
    schema = T.StructType([*member, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return packed.mapInArrow(laid_out, schema).select(*pieces.columns, "sequence_id", "offset")


def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each member of each sequence, with the number of tokens before it."""
    for batch in batches:
        members = batch.column("members")
        flat, of = members.flatten(), pc.list_parent_indices(members)
        ends = np.cumsum(flat.field("length").to_numpy())
        starts = np.r_[0, ends[:-1]]
        first = np.r_[0, np.cumsum(members.value_lengths().to_numpy())[:-1]]
        yield pa.RecordBatch.from_arrays(
            [*flat.flatten(), batch.column("sequence_id").take(of), pa.array(starts - starts[first][of.to_numpy()], pa.int64())],
            [*(f.name for f in flat.type), "sequence_id", "offset"])


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All of ``docs`` (``doc_id``, ``text``) packed into sequences of at most CAPACITY tokens: one row
    per piece as in ``token_pieces``, with its ``sequence_id`` and ``offset``. ``vocabulary`` is a
    ``tokenizers`` file, by default VOCABULARY in the folder TOKENIZER_DIR. Repeated rows are packed
    each, a null id is carried along, other columns are ignored, and no documents give no rows."""
    return pack(token_pieces(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def packed_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``packed_documents`` with the ``ids`` of each piece. Only the pieces' lengths go through the
    packing rounds; the ids are joined to the finished layout by a number given to each piece, so
    that repeated rows and null ids keep their own."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    cut = token_pieces(docs, vocabulary, with_ids=True)
    pieces = written(cut.withColumn("number", F.monotonically_increasing_id()), "pieces")
    layout = pack(pieces.select("number", "length")).select("number", "sequence_id", "offset")
    return with_numbers(pieces.join(layout, "number").select(*(c for c in cut.columns if c != "ids"), "sequence_id", "offset", "ids"), vocabulary)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the tokens to train on, from packed pieces that carry ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
