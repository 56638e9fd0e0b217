"""Text operators against brute force, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from dwforge.llm import pii, repeats, repetition, simhash
from dwforge.llm.vectors import roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fingerprint string, spans int"


def documents(spark, texts):
    """Rows with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA)


def word_repeats(text):
    words = WORD.findall(text)
    seen = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return words, len(inside)


def test_repetition(spark):
    rng = random.Random(1)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join(rng.choices(["a", "bé", "c\n", "\x1cd", "|"], k=rng.randint(0, 90))) for _ in range(60)]
    clean = " ".join(f"w{i}" for i in range(200))
    texts += [None, "", " \n\t", clean, clean, f"{clean} {passage} {clean[:40]} {passage}", f"{passage} x {passage} " + clean[:200]]
    rows = {r.doc_id: r for r in repetition.repetition_verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, repeated = word_repeats(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert rows[i].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
    n = len(texts)
    assert [rows[i].kept for i in range(n - 7, n)] == [False, False, False, True, True, True, False]
    kept = repetition.without_repetitive(documents(spark, texts))
    assert kept.schema == documents(spark, []).schema and {r.doc_id for r in kept.collect()} == {i for i in rows if rows[i].kept}


def test_longest_repeats():
    rng = random.Random(2)
    for _ in range(200):
        symbols = [rng.randint(0, 2) for _ in range(rng.randint(0, 25))]
        found = repetition.repeat_lengths(np.array(symbols, np.int64)).tolist()
        for i, length in enumerate(found):
            best = max((k for k in range(len(symbols) - i + 1) for j in range(len(symbols) - k + 1)
                        if j != i and symbols[i : i + k] == symbols[j : j + k]), default=0)
            assert length == best or length == 0 and best < 3


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    texts = [None, "", "One", "one", "one two", "A b C d"]
    for _ in range(50):  # near copies: one word of 300 changed, so that links of zero to many bits arise
        words = list(base)
        words[rng.randrange(300)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=80)) for _ in range(20)]

    def bits(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = simhash.simhash_groups(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == [(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]
    assert len(set(group)) < len(set(prints)) < len(texts)
    kept = simhash.one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_links_of_many_close_fingerprints(spark):
    """Groups with far more fingerprints than are compared at once, beside isolated ones."""
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for changes, size in ((2, 700), (5, 700)):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, changes))) for _ in range(size)}
    prints = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    a, b = np.nonzero(near)
    want = roots(len(prints), a, b)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits long")
    links = [tuple(int(x) % 2**64 for x in r) for r in simhash.fingerprint_links(rows).collect()]
    place = {int(p): i for i, p in enumerate(prints)}
    a, b = np.array([[place[x] for x in link] for link in links]).T
    assert (roots(len(prints), a, b) == want).all() and len(set(want)) > 300


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_repeated_passages(spark, group, monkeypatch):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (group,))
    rng = random.Random(4)
    letters = "abcé \n"
    passages = ["".join(rng.choices(letters, k=k)) for k in (150, 199, 200, 201, 260, 400, 900)]
    texts = ["".join(rng.choice([rng.choice(passages), "".join(rng.choices(letters, k=rng.randint(0, 300))), "a" * rng.randint(0, 500)])
                     for _ in range(rng.randint(0, 5))) for _ in range(50)]
    texts += [*texts[:4], "", None, "b" * 199, "c" * 200, "d" * 201]
    data = [(t or "").encode() for t in texts]
    times = collections.Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    want = []
    for i, text in enumerate(data):
        covered = {k for j in range(len(text) - 199) if times[text[j : j + 200]] > 1 for k in range(j, j + 200)}
        kept = bytes(b for k, b in enumerate(text) if k not in covered)
        want.append((i, len(text), len(covered), sum(k - 1 not in covered for k in covered), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.repeated_passages(documents(spark, texts)).collect())) == want
    left = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    assert left[51].text in ("", left[1].text) and left[55].text is None and left[0].fingerprint == "own"


def test_text_keys_are_independent(spark):
    k1, k2 = spark.createDataFrame([("some text",)], "text string").select(*repeats.text_key()).first()
    one = (1).to_bytes(4, "little")
    assert k2 % 2**64 != xxhash.xxh64_intdigest(one, k1 % 2**64)
    assert k2 % 2**64 == xxhash.xxh64_intdigest(b"some text", xxhash.xxh64_intdigest(one, 42))


def test_repeated_and_unnamed_rows(spark):
    """Ids that are missing or shared; every group keeps one row and every row its own verdict."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(90)) for c in "abc")
    rows = spark.createDataFrame([(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (3, "short"), (None, "short")],
                                 "doc_id long, text string")
    clean = repetition.without_repetitive(rows)
    assert sorted(r.text for r in clean.collect()) == sorted([one] * 4 + [two] * 2 + [three])
    assert sorted(map(tuple, simhash.one_per_group(clean).collect()), key=lambda r: r[1]) == [(1, one), (None, two), (3, three)]


# The numbers, names and addresses below are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_spans():
    rng = random.Random(5)
    alphabets = ["0123456789..@@++-- ()aB:/é", "4111 -0 1"]
    for i in range(20_000):
        text = "".join(rng.choices(alphabets[i % 2], k=rng.randint(0, 50)))
        want = sorted(((m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])),
                      key=lambda s: (s[0], pii.KINDS.index(s[2])))
        assert [s for s in pii.personal_spans(text) if s[2] in pii.BASE] == want, text


def test_masking(spark):
    texts = ["Write to a.b@mail.example.com or +49 (30) 123-4567.", None, "", "IBAN: DE89 3704 0044 0532 0130 00; https://me:pw@host.example/"]
    masked = {r.doc_id: r.text for r in pii.without_personal_data(documents(spark, texts)).collect()}
    assert masked == {0: "Write to [EMAIL] or [PHONE].", 1: None, 2: "", 3: "IBAN: [ACCOUNT]; https://[LOGIN]/"}
    row = pii.personal_data(documents(spark, texts)).where("doc_id = 0").first()
    assert (row.n_email, row.n_phone, row.spans) == (1, 1, "email:9:29,phone:33:50")
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


@pytest.mark.parametrize("text", ["Account Number: 12345678", "ACCOUNT NUMBER 12345678", "Passport No. X1234567", "passport NR X1234567",
                                  "Tax ID 12-3456789", "TAX ID: 12-3456789", "İ Tax Id 12-3456789", "iBAN DE89 3704 0044 0532 0130 00"])
def test_account_words_in_any_case(text):
    start = re.search("X?[0-9]|DE", text).start()
    assert (start, len(text), "account") in pii.personal_spans(text)


@pytest.mark.parametrize("job", [repetition.repetition_verdicts, simhash.simhash_groups, repeats.repeated_passages, pii.personal_data,
                                 repetition.without_repetitive, simhash.one_per_group, repeats.without_repeats, pii.without_personal_data])
def test_no_rows_and_null_ids(spark, job):
    assert job(documents(spark, [])).count() == 0
    long = " ".join(f"w{i}" for i in range(90))
    rows = spark.createDataFrame([(None, long, "own", 1), (7, "other " + long[:290] + " end" * 9, "own", 1)], SCHEMA)
    assert {r.doc_id for r in job(rows).collect()} <= {None, 7}
    assert None in {r.doc_id for r in job(rows).collect()}
