"""Secrets in texts: announced credentials by pattern, others by how random their characters are.

Two Markov models of characters are compared: one of random strings, one of ordinary identifiers. A
string is a secret if the first explains it far better. Both are learned from labelled samples:
the values of announced credentials in the documents are random strings, and all other text is
ordinary. Identifiers are words joined by a separator or by a capital letter, so the ordinary model
takes the characters that begin and end words as neighbours, too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import text_batches

BATCH_BYTES = 8 << 20

#: Kinds in the order that breaks ties. The first three are the base kinds.
BASE = ("assign", "access", "hex")
KINDS = (*BASE, "random")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}+")
HEX = re.compile(r"[0-9a-f]{16,}+")
LEAST_VALUE = 12

#: What may be a secret that nothing announces: strings of these characters, at least 16 long.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")

#: How much likelier a string must be under the random model, as a natural logarithm. At e^14 to
#: one, a secret is still the better guess if only one string in a million is one.
LEAST_RATIO = 14.0

SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SEPARATORS = "+/_=-"
OTHER = len(SYMBOLS)  # any other character, a blank for one
SIZE = OTHER + 1
CASES = slice(0, 26), slice(26, 52)
CODES = np.full(256, OTHER, np.int64)
CODES[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(OTHER)

#: The random model's share for even draws from all letters and digits; the samples that the
#: documents announce needn't cover every alphabet.
EVEN_SHARE = 0.5


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of announced values of at least 12 characters, access key ids of at least
    18 and lower-case hexadecimal strings of at least 16, by start, then kind. Within a kind, spans
    don't overlap, and what belongs to a value that is too short is not read again."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def transitions(text: bytes) -> np.ndarray:
    """How often each character follows each other one."""
    codes = CODES[np.frombuffer(text, np.uint8)]
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def labelled(text: str) -> tuple[str, str]:
    """The text's samples of random strings and of ordinary text, each joined by blanks."""
    secret, ordinary, done = [], [], 0
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= LEAST_VALUE:
            secret.append(m[1])
            ordinary.append(text[done:m.start(1)])
            done = m.end(1)
    ordinary.append(text[done:])
    return " ".join(secret), " ".join(ordinary)


def likelihood_ratios(secret: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """For each pair of characters, the logarithm of how much likelier the second follows the first in a
    random string than in an identifier, from the transitions counted in samples of both."""
    secret, ordinary = (np.asarray(x, float).reshape(SIZE, SIZE) for x in (secret, ordinary))
    seen, even = secret[:OTHER, :OTHER], np.where(np.arange(OTHER) < OTHER - len(SEPARATORS), 1.0, 0.1)
    even = np.broadcast_to(even / even.sum(), seen.shape)
    total = seen.sum(1, keepdims=True)
    random = EVEN_SHARE * even + (1 - EVEN_SHARE) * np.where(total > 0, seen / np.maximum(total, 1), even)
    # identifiers: within words as in the text or in capitals, and words joined by separators, capitals or nothing
    ordinary = ordinary.copy()
    for rows, columns in (CASES, CASES), (CASES, (OTHER, OTHER)), ((OTHER, OTHER), CASES):
        ordinary[rows[1], columns[1]] += ordinary[rows[0], columns[0]] / 10
    ends, begins = ordinary[:OTHER, OTHER], ordinary[OTHER, :OTHER]
    capital = begins.copy()
    capital[26:52] += capital[:26]
    capital[:26] = 0
    words = ordinary[:OTHER, :OTHER] + np.outer(ends, capital + begins) / max(2 * begins.sum(), 1)
    for c in range(OTHER - len(SEPARATORS), OTHER):
        words[:, c] += ends / len(SEPARATORS)
        words[c] += begins / len(SEPARATORS)
    common = words.sum(0) + 0.5
    words += OTHER / 2 * common / common.sum()  # what never followed a character is as likely as it is anywhere
    ratios = np.log(random) - np.log(words / words.sum(1, keepdims=True))
    # ruled lines and alphabets aren't random, however rare: no character speaks for that after itself or the one before it
    step = np.arange(OTHER) - np.arange(OTHER)[:, None]
    return np.where((step == 0) | (step == 1), np.minimum(ratios, 0), ratios)


def learned_ratios(docs: DataFrame) -> np.ndarray:
    """``likelihood_ratios`` from the labelled samples in all ``docs`` (``text``). Each task adds up its
    own counts; the sum has one row per pair of characters, whatever the size of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for part in text_batches([batch], "text", BATCH_BYTES):
                samples = [labelled(t) for t in part.column("text").to_pylist() if t]
                for k in range(2):
                    counts[k] += transitions(f" {' '.join(s[k] for s in samples)} ".encode())
        pair = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[0, pair]), pa.array(counts[1, pair])], ["pair", "secret", "ordinary"])

    rows = (docs.select("text").mapInArrow(count, "pair long, secret long, ordinary long")
            .groupBy("pair").agg(F.sum("secret").alias("secret"), F.sum("ordinary").alias("ordinary")).collect())
    counts = np.zeros((2, SIZE * SIZE))
    for pair, secret, ordinary in rows:
        counts[:, pair] = secret, ordinary
    return likelihood_ratios(*counts)


def secret_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, str]]:
    """The base spans of ``text`` and ``random`` ones: strings that no base span touches and whose
    characters follow each other as in random strings. By start, then kind."""
    base = base_spans(text)
    starts, reach = [-1, *(s[0] for s in base)], list(accumulate((s[1] for s in base), max, initial=-1))
    found = []
    for m in CANDIDATE.finditer(text):
        codes = CODES[np.frombuffer(m[0].encode(), np.uint8)]
        if ratios[codes[:-1], codes[1:]].sum() >= LEAST_RATIO and reach[bisect_left(starts, m.end()) - 1] <= m.start():
            found.append((m.start(), m.end(), "random"))
    return sorted(base + found, key=lambda s: (s[0], KINDS.index(s[2]))) if found else base


def text_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its secrets as ``spans`` (``kind``, ``start``,
    ``end``; code points, end exclusive), by start, then kind.

    ``ratios`` come from ``learned_ratios``. Null and empty texts have no spans; repeated rows get a row
    each, a null id is carried along, other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in text_batches(batches, "text", BATCH_BYTES):
            spans = [[(kind, start, end) for start, end, kind in secret_spans(t or "", ratios)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kinds))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>")
