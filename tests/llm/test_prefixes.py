"""The prefix trie against one built from whole texts. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from dwforge.llm.prefixes import id_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
HEADS = "conv_id long, base_id long, head long"


def trie(turns: list[tuple], heads: list[tuple]) -> Counter:
    """Each node's smallest member, depth, parent's smallest member, members, children, leaves, saved bytes
    and the ids that end there."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        role, text = role or "", text or ""
        own[conv].append((turn is not None, turn or 0, role, hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest(), text))
    own = {c: [(x[2], x[4]) for x in sorted(rows)] for c, rows in own.items()}
    rebuilt = {c: own.get(base, [])[:head] + own.get(c, [])[head:] for c, base, head in heads}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node],
                    ",".join(str(c) for c in of if len(rebuilt[c]) == len(node))) for node, of in members.items())


def found(spark, turns: list[tuple], heads: list[tuple], **options) -> tuple[Counter, Counter]:
    """The operator's nodes with each one's digest, and what they should be."""
    table = spark.createDataFrame(turns, TURNS).selectExpr("*", "1 as node", "2 as depth", "'x' as n_bytes")
    nodes, ends = prefix_trie(table, spark.createDataFrame(heads, HEADS), **options)
    digests = {(r.depth, r.node): r.sha256 for r in id_digests(ends).collect()}
    got = Counter((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digests.get((r.depth, r.node)))
                  for r in nodes.collect())
    want = Counter({(*n[:-1], hashlib.sha256(n[-1].encode()).hexdigest() if n[-1] else None): k for n, k in trie(turns, heads).items()})
    return got, want


def drawn(seed: int) -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(seed)
    turns = [(c, draw.choice([None, *range(k + 1)]), draw.choice(["user", "assistant", None]), draw.choice(["", None, "é", "yes", "no"]))
             for c in range(30) for k in range(draw.choice([0, 1, 2, 5, 9]))]
    turns += draw.sample(turns, 10)  # repeated rows
    return turns, [(c, draw.choice([c, c - c % 5, 99]), draw.randint(0, 6)) for c in range(30)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_whole_texts(spark, seed):
    got, want = found(spark, *drawn(seed))
    assert got == want


def test_one_long_conversation_over_many_tasks(spark):
    turns = [(7, k, "user", str(k % 3)) for k in range(900)] + [(8, k, "user", str(k % 3)) for k in range(500)] + [(9, 0, "user", "0")]
    got, want = found(spark, turns, [(7, 7, 0), (8, 8, 0), (9, 7, 400)])
    assert got == want


def test_shared_fingerprints_are_found_and_made_anew(spark):
    # multiplied by 1, a sequence and its turns in another order have one fingerprint
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    heads = [(1, 1, 0), (2, 2, 0)]
    with pytest.raises(ValueError):
        found(spark, turns, heads, multipliers=[1])
    got, want = found(spark, turns, heads, multipliers=[1, 12345])
    assert got == want


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([(None, 1, "user", "lost")], TURNS), spark.createDataFrame([], HEADS))
    assert nodes.count() == ends.count() == id_digests(ends).count() == 0
