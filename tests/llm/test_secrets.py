"""Secrets: the announced kinds against plain patterns, the others by held-out accuracy.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

from dwforge.llm.secrets import LEAST_RATIO, base_spans, learned_ratios, secret_spans, text_secrets, transitions

WORDS = ("the order of customer data table index value count read write file user name list open close first last page "
         "number string result error message request response server client time date update delete insert select").split()


def drawn(draw: random.Random, characters: str, length: int) -> str:
    return "".join(draw.choice(characters) for _ in range(length))


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(words)) + f" {draw.randrange(10**6)}"


def test_announced_kinds_match_plain_patterns():
    draw = random.Random(1)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ":", " ", "  ", '"', "'", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef",
             "abc", "/+._-=", "Zz9", "é", "ſecret", "\n"]
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    seen = 0
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        want = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert base_spans(text) == [(a, b, kind) for a, _, b, kind in sorted(want)]
        seen += len(want)
    assert seen > 1000


def test_random_strings_are_told_from_identifiers(spark):
    draw = random.Random(2)
    letters = string.ascii_letters + string.digits
    docs = [(k, prose(draw, 60) + (f' token = "{drawn(draw, "0123456789abcdef", 40)}"' if k % 4 == 0 else "")) for k in range(400)]
    ratios = learned_ratios(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    secrets = [drawn(draw, alphabet, n) for alphabet, n in [(letters, 20), (letters + "+/", 40), (string.ascii_uppercase + string.digits, 24)] for _ in range(300)]
    joined = ["_".join, "-".join, "/".join, lambda w: "".join(x.capitalize() for x in w), lambda w: w[0] + "".join(x.capitalize() for x in w[1:])]
    plain = [x for k in range(900) if len(x := joined[k % 5]([draw.choice(WORDS) for _ in range(4)])) >= 16]
    plain += ["-" * 80, "=" * 40, "_" * 30, "x" * 50, string.ascii_lowercase, "20" * 10]
    caught = [any(s[2] == "random" for s in secret_spans(f"see {x} there", ratios)) for x in secrets]
    wrong = [x for x in plain if any(s[2] == "random" for s in secret_spans(f"see {x} there", ratios))]
    assert sum(caught) >= 0.98 * len(caught)
    assert len(wrong) <= 0.01 * len(plain), wrong[:5]


def test_odd_rows(spark):
    key = "Kq7Zt0Xw3Vb9Lm2Np8Rs"
    long = "x" * 2_000_000 + " " + "- " * 500_000 + f"token={key}"
    rows = [(1, None), (2, ""), (None, f"é token: {key}"), (3, f"é {key}."), (3, f"é {key}."), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as spans", "1 as start")
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in text_secrets(docs, learned_ratios(docs)).collect()), key=str)
    assert got == sorted([(1, []), (2, []), (None, [("assign", 2, 9 + len(key))]), (3, [("random", 2, 2 + len(key))]),
                          (3, [("random", 2, 2 + len(key))]), (4, [("assign", len(long) - len(key) - 6, len(long))])], key=str)
    none = docs.limit(0)
    assert text_secrets(none, learned_ratios(none)).count() == 0
    assert LEAST_RATIO > 0 and transitions(b"").sum() == 0
