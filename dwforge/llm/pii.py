"""Personal data in texts: anchors found with one Aho-Corasick pass, expanded by local parsers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from dwforge.llm.common import text_batches

BATCH_BYTES = 8 << 20

#: Kinds in the order that breaks ties. The first four are the base kinds.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "login", "account")

#: Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "konto", "compte", "cuenta")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++@")  # stops at a slash, so no stretch is read for two anchors
ACCOUNT = re.compile(r"(?i: ?(?:number|no|nr))?[ .:#=]{1,4}([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


@cache
def anchors() -> ahocorasick.Automaton:
    """Each anchor with its kind, in lower case."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    found.add_word("://", ("login", 3))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of everything personal in ``text``, by start, then kind.

    Within a kind, spans don't overlap: what a parser has read is never read again for that kind,
    also if its check failed. Base kinds: e-mail addresses, IPv4 addresses (parts up to 255), card
    numbers (12 to 19 digits that pass the Luhn check) and phone numbers (a plus, 9 to 15 digits).
    Beside these, ``login`` is a user name and password in a URL, and ``account`` an identifier
    with at least six digits right after a word that announces one, in upper or lower case."""
    spans = []
    read = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in anchors().iter(text.encode().lower().decode()):  # on bytes, touches ASCII only and moves nothing
        at = last + 1 - size
        if kind == "digit":
            if at >= read["card"]:
                m = CARD.match(text, at)
                read["card"] = m.end() if m else at + 1
                if m and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                    spans.append((at, m.end(), "card"))
            if at >= read["ip"]:
                m = ADDRESS.match(text, at)
                read["ip"] = (m or DIGITS.match(text, at)).end()
                if m and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    spans.append((at, m.end(), "ip"))
        elif kind == "email":
            start = at
            while start > read["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                read["email"] = m.end()
                spans.append((start, m.end(), "email"))
        elif at >= read[kind]:
            if kind == "phone":
                m = PHONE.match(text, at)
                if m and 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((at, m.end(), "phone"))
            elif kind == "login":
                m = LOGIN.match(text, last + 1)
                if m:
                    spans.append((last + 1, m.end() - 1, "login"))
            else:
                m = ACCOUNT.match(text, last + 1) if not (at and text[at - 1].isalpha()) else None
                if m and sum(map(str.isdigit, m[1])) >= 6:
                    spans.append((m.start(1), m.end(), "account"))
            if m:
                read[kind] = m.end()
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span, or each run of overlapping spans, replaced by its first kind in
    brackets."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the number of spans of each base kind,
    the SHA-256 of the base spans' list, and the list of all spans as ``kind:start:end`` (code
    points, end exclusive). Null and empty texts have none; repeated rows get a row each, a null id
    is carried along, other columns are ignored."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            found = [personal_spans(t or "") for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s[2] in BASE] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE),
                 pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base], pa.string()),
                 pa.array([joined(spans) for spans in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in BASE), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"n_{k} long" for k in BASE)
        + ", base_sha256 string, spans string")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all other columns as they are. A null text
    stays null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", BATCH_BYTES):
            texts = [t if t is None else masked(t, personal_spans(t)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
