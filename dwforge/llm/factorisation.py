"""Quality classifier: a factorisation machine over hashed words, structure and length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import text_batches

BUCKETS = 1 << 15
FACTORS = 8
#: The model is fitted on at most so many labelled rows, chosen by a hash of their id.
MOST_ROWS = 20_000
EPOCHS = 6
BATCH_BYTES = 4 << 20
#: Score from which a text counts as good.
THRESHOLD = 0.3

STRUCTURE = ("log_words", "log_chars", "word_size", "distinct", "repeated_next", "symbols", "bars", "digits", "ends", "lines", "alphabetic")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse word features of all texts (text number, hash bucket, value; each text's values have
    length one) and a dense row of structure statistics per text."""
    n = len(texts)
    words = pc.ascii_split_whitespace(texts)
    of, words = pc.list_parent_indices(words).to_numpy(), words.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    of, words = of[real].astype(np.int64), words.filter(pa.array(real))
    coded = words.dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    codes = coded.indices.to_numpy() if len(words) else np.zeros(0, np.int64)
    hashed = np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in names), np.int64, len(names))

    pairs, counts = np.unique(of * BUCKETS + hashed[codes], return_counts=True)
    row, bucket, value = pairs // BUCKETS, pairs % BUCKETS, np.log1p(counts)
    value /= np.sqrt(np.bincount(row, value**2, n))[row]

    total = np.maximum(np.bincount(of, minlength=n), 1)
    chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    share = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy()
    same = np.r_[False, (codes[1:] == codes[:-1]) & (of[1:] == of[:-1])][: len(of)]
    structure = np.column_stack([
        np.log1p(total), np.log1p(chars), np.bincount(of, pc.utf8_length(words).to_numpy(), n) / total,
        np.bincount(np.unique(of * (len(names) + 1) + codes) // (len(names) + 1), minlength=n) / np.sqrt(total),
        np.bincount(of, same, n) / total, share(r"[#*$%&<>{}=_]") / total, share(r"\|") / total, share(r"[0-9]") / chars,
        share(r"[.!?]") / total, share(r"\n") / total, share(r"\pL") / chars])
    return row, bucket, value, structure


class FactorisationMachine:
    """Weights of all features and low-rank weights of their pairs. The pairs' sum takes linear time:
    half of the squared sum less the sum of squares, per factor."""

    def __init__(self) -> None:
        size = BUCKETS + len(STRUCTURE)
        self.bias, self.single = np.zeros(1), np.zeros(size)
        self.pairs = np.random.default_rng(0).normal(0, 0.02, (size, FACTORS))
        self.mean, self.spread = np.zeros(len(STRUCTURE)), np.ones(len(STRUCTURE))

    def rows(self, found: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words and structure as one sparse matrix, sorted by row."""
        row, bucket, value, structure = found
        n, k = structure.shape
        scaled = np.clip((structure - self.mean) / self.spread, -4, 4) / 2
        row = np.r_[row, np.repeat(np.arange(n), k)]
        by = np.argsort(row, kind="stable")
        return row[by], np.r_[bucket, np.tile(np.arange(BUCKETS, BUCKETS + k), n)][by], np.r_[value, scaled.ravel()][by]

    def margins(self, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        weighted = self.pairs[column] * value[:, None]
        sums = np.add.reduceat(weighted, starts, axis=0)
        pairs = (sums**2 - np.add.reduceat(weighted**2, starts, axis=0)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.single[column] * value, starts) + pairs, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(*self.rows(features(texts)))[0], -30, 30)))

    def fit(self, found: tuple, labels: np.ndarray) -> None:
        """Logistic loss, small random batches, step sizes by the size of past gradients (AdaGrad)."""
        self.mean, self.spread = found[3].mean(axis=0), found[3].std(axis=0) + 1e-6
        row, column, value = self.rows(found)
        ends = np.searchsorted(row, np.arange(len(labels) + 1))
        random = np.random.default_rng(1)
        past = [np.full_like(w, 1e-6) for w in (self.bias, self.single, self.pairs)]
        for _ in range(EPOCHS):
            for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
                sizes = ends[batch + 1] - ends[batch]
                at = np.repeat(ends[batch] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
                r, c, v = np.repeat(np.arange(len(batch)), sizes), column[at], value[at]
                margin, sums = self.margins(r, c, v)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
                used, place = np.unique(c, return_inverse=True)
                push = error[r] * v
                single = np.bincount(place, push) + 1e-5 * self.single[used]
                each = push[:, None] * (sums[r] - self.pairs[c] * v[:, None])
                pairs = np.column_stack([np.bincount(place, each[:, f]) for f in range(FACTORS)]) + 1e-4 * self.pairs[used]
                for weight, before, which, gradient, rate in (
                        (self.bias, past[0], slice(None), error.sum(keepdims=True), 0.1),
                        (self.single, past[1], used, single, 0.1), (self.pairs, past[2], used, pairs, 0.02)):
                    before[which] += gradient**2
                    weight[which] -= rate * gradient / np.sqrt(before[which])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a fifth of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> FactorisationMachine:
    """Learns ``quality`` (0 or 1) of ``labels`` from the texts of the same ``doc_id`` in ``docs``; rows
    held out are never used. Without labels of both kinds, every text scores one half."""
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_rows bounds its size

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            row, bucket, value, structure = features(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value, pa.float32())), pa.array(list(structure), pa.list_(pa.float64()))],
                ["doc_id", "quality", "buckets", "values", "structure"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    prepared = rows.mapInArrow(prepare, f"doc_id {kind}, quality int, buckets array<int>, values array<float>, structure array<double>")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        model = FactorisationMachine()
        model.pairs[:] *= bool(held)
        if held:
            table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("quality", "ascending")]).combine_chunks()
            labels = table.column("quality").to_numpy()
            if 0 < labels.mean() < 1:
                buckets, values = table.column("buckets").combine_chunks(), table.column("values").combine_chunks()
                row = np.repeat(np.arange(len(labels)), buckets.value_lengths().to_numpy())
                model.fit((row, buckets.flatten().to_numpy(), values.flatten().to_numpy().astype(float), np.array(table.column("structure").to_pylist())), labels)
            else:
                model.pairs[:] = 0
        yield pa.RecordBatch.from_pydict({"weights": [w.ravel() for w in vars(model).values()]}, pa.schema([("weights", pa.list_(pa.float64()))]))

    model = FactorisationMachine()
    # a shuffle, so that only the learning is left to one task, not the reading before it
    fitted = prepared.repartition(1).mapInArrow(learn, "weights array<double>").collect()
    for (name, empty), found in zip(vars(model).items(), fitted):
        setattr(model, name, np.array(found.weights).reshape(empty.shape))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): whether it was held out from learning, the
    probability that its text is good, and whether that reaches THRESHOLD. Only the text counts. A
    null text is scored as an empty one, a null id is carried along, other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, most_rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            scores = model.value.score(pc.fill_null(batch.column("text").cast(pa.string()), ""))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
