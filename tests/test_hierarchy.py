"""Management chains against a brute-force walk, with broken references and cycles."""

from __future__ import annotations

from dwforge.operators.hierarchy import walk_managers

# code -> manager: a tree 1 <- 2 <- 3 <- 4, a broken reference 5 -> 99, a cycle 6 -> 7 -> 8 -> 6 with a tail 9 -> 6,
# and a chain of 70 below 4 and one of 20 that leads into the cycle
PEOPLE = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 8, 8: 6, 9: 6, 10: 10}
PEOPLE |= {101: 4, 201: 9, **{i: i - 1 for i in (*range(102, 171), *range(202, 221))}}


def brute(start):
    path, cur = [start], start
    while True:
        nxt = PEOPLE[cur]
        if nxt is None:
            return len(path) - 1, cur, False, False, path
        if nxt not in PEOPLE:
            return len(path) - 1, cur, True, False, path
        if nxt in path:
            return len(path) - 1, cur, False, True, path
        path.append(nxt)
        cur = nxt


def test_walk_matches_brute_force(spark):
    df = spark.createDataFrame(list(PEOPLE.items()), "C bigint, M bigint")
    ends, steps = walk_managers(df, "C", "M")
    got = {r.START: (r.DEPTH, r.TOP, r.BROKEN, r.CYCLE) for r in ends.collect()}
    assert got == {k: brute(k)[:4] for k in PEOPLE}
    pairs = sorted((r.START, r.STEP, r.ANCESTOR) for r in steps.collect())
    assert pairs == sorted((k, i, a) for k in PEOPLE for i, a in enumerate(brute(k)[4]) if i)
