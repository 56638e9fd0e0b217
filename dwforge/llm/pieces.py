"""SentencePiece encoding and decoding with the N best segmentations of every text."""

from __future__ import annotations

import heapq
import math
import os
from bisect import insort
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from dwforge.llm.common import text_batches

BEST = 4
BATCH_BYTES = 4 << 20
MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a space sign that is in the text itself; no vocabulary has it, so it is spelled in bytes.
LITERAL = "￿"
#: Parts are segmented together up to about so many characters.
TOGETHER = 1 << 18
#: Parts of more characters are segmented one by one.
LONG = 4096
#: Best paths of so many parts are remembered in a task.
REMEMBERED = 500_000


class Segmenter:
    """A model's pieces and their scores. No piece has a space sign but as its first character (those of
    spaces alone are not used), so the parts of a text between spaces are independent. A model made by merging has ranks for scores; these count as
    logarithms of Zipf's frequencies. Characters without a piece are spelled in bytes, which costs more
    than any piece."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        plain = {p: i for p, i in plain.items() if SPACE not in p[1:]}
        known = min(s for s in map(model.get_score, plain.values()) if s > -1e8)  # the space alone has no rank and counts as last
        score = {p: max(known, model.get_score(i)) for p, i in plain.items()}
        self.score = {p: -math.log(1 - s) for p, s in score.items()} if known < -1000 else score
        self.ids, self.spelled = plain, 1.5 * min(self.score.values())
        self.model = model
        self.worth = np.full(size, self.spelled)
        self.worth[list(plain.values())] = [self.score[p] for p in plain]
        self.text = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.longest = max(map(len, plain))
        self.forget()

        # a trie as sorted keys (node, character) with the node behind each
        nodes = {"": 0}
        for piece in sorted(plain):
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]) + 1, n) for p, n in nodes.items() if p)
        self.keys, self.next = np.array(steps, np.int64).T.copy()
        self.inner = np.isin(np.arange(len(nodes)), self.keys >> 21)
        self.piece = np.full(len(nodes), -1)
        self.value = np.full(len(nodes), -np.inf)
        for p, i in plain.items():
            self.piece[nodes[p]], self.value[nodes[p]] = i, self.score[p]

    def forget(self) -> None:
        """Starts without remembered parts."""
        self.known: dict[str, int] = {}
        self.best_paths = [np.zeros(0), np.zeros(0), *(np.zeros(0, np.int64) for _ in range(4))]

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The number of parts of each text, all their codes, and the part that each code stands for."""
        split = pc.split_pattern(pc.replace_substring(texts, SPACE, LITERAL), " ")
        coded = split.flatten().dictionary_encode()
        real = np.repeat(pc.binary_length(texts).to_numpy() > 0, split.value_lengths().to_numpy())
        sizes = np.where(pc.binary_length(texts).to_numpy() > 0, split.value_lengths().to_numpy(), 0)
        return sizes, coded.indices.to_numpy()[real], [SPACE + p for p in coded.dictionary.to_pylist()]

    def spelling(self, char: str) -> list[int]:
        return [self.bytes[b] for b in (SPACE if char == LITERAL else char).encode()]

    def edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of every piece by where it ends and its length less one; -1 for a character that
        has to be spelled, minus infinity where there is nothing. Codes of zero end the parts."""
        n = len(chars)
        score, piece = np.full((n + self.longest, self.longest), -np.inf), np.full((n + self.longest, self.longest), -1, np.int32)
        start, node = np.arange(n), np.zeros(n, np.int64)
        for size in range(self.longest):
            key = node << 21 | chars[start + size]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = np.flatnonzero(self.keys[found] == key)
            start, node = start[fits], self.next[found[fits]]
            score[start + size + 1, size], piece[start + size + 1, size] = self.value[node], self.piece[node]
            start, node = start[self.inner[node]], node[self.inner[node]]
            keep = start + size + 1 < n
            start, node = start[keep], node[keep]
        odd = np.flatnonzero((piece[1 : n + 1, 0] < 0) & (chars > 0))
        code = chars[odd]
        score[odd + 1, 0] = self.spelled * (1 + (code > 0x80) + (code > 0x800) + (code > 0x10000))
        return score, piece

    def viterbi(self, parts: list[str]) -> tuple[np.ndarray, ...]:
        """For every position of all ``parts``, one after another: the best and second best score of what
        stands before it, and the last piece (-1: spelled) and its length on the best path. A part has one
        position more than characters. All parts advance together."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        base = np.r_[0, np.cumsum(sizes + 1)]
        # codes go up by one, so that zero can end a part
        chars = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        chars[base[1:] - 1] = 0
        score, piece = self.edges(chars)
        room = self.longest  # so many positions before the first, from where nothing comes
        best, second = np.full(base[-1] + room, -np.inf), np.full(base[-1] + room, -np.inf)
        last, length = np.full(base[-1], -1), np.ones(base[-1], np.int64)
        best[base[:-1] + room] = 0
        order = np.argsort(-sizes, kind="stable")
        falling, starts = -sizes[order], base[order]
        for i in range(1, int(sizes.max(initial=0)) + 1):
            at = starts[: np.searchsorted(falling, -i, "right")] + i
            width = min(i, self.longest)
            reach = (at + room)[:, None] - np.arange(1, width + 1)
            edge = score[at, :width]
            ways = best[reach] + edge
            top = ways.argmax(axis=1)
            rows = np.arange(len(at))
            best[at + room] = ways[rows, top]
            ways[rows, top] = -np.inf
            second[at + room] = np.maximum(ways.max(axis=1), (second[reach] + edge).max(axis=1))
            last[at], length[at] = piece[at, top], top + 1
        return base, best[room:], second[room:], last, length

    def single(self, char: str) -> float:
        """The score of one character, spelled if need be."""
        return self.score[char] if char in self.score else self.spelled * len(self.spelling(char))

    @lru_cache(100_000)
    def search(self, part: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a part, best first: A* from its end, where the scores of
        the forward pass say exactly what the rest of a path can reach.

        So every open path stands for a segmentation with a known score, and only as many need to stay
        open as are still wanted. Of equally good ones, the path nearest the start goes on first."""
        before = [0.0]
        for at in range(1, len(part) + 1):
            before.append(max(before[at - size] + (self.score.get(part[at - size : at], -math.inf) if size > 1 else self.single(part[at - 1]))
                              for size in range(1, min(self.longest, at) + 1)))
        found: list[tuple[float, list[int]]] = []
        tie, queue = 0, [(-before[-1], len(part), 0, 0.0, ())]
        while queue:
            _, at, _, done, path = queue.pop(0)
            if not at:
                ids = []
                while path:
                    ids += path[0] if isinstance(path[0], list) else [path[0]]
                    path = path[1]
                found.append((done, ids))
                continue
            for size in range(1, min(self.longest, at) + 1):
                piece = part[at - size : at]
                ids: int | list[int]
                if piece in self.score:
                    score, ids = self.score[piece], self.ids[piece]
                elif size == 1:
                    ids = self.spelling(piece)
                    score = self.spelled * len(ids)
                else:
                    continue
                total = -(done + score + before[at - size])
                if len(queue) < n - len(found) or total <= queue[-1][0]:
                    tie += 1
                    insort(queue, (total, at - size, tie, done + score, (ids, path)))
                    del queue[n - len(found):]
        return found

    def encode(self, texts: list[str], n: int = BEST) -> list[tuple[np.ndarray, np.ndarray, list[tuple[float, dict[tuple[int, int], list[int]]]]]]:
        """For each text the model's own ids, those of the segmentation with the best score, and the ``n`` best
        ones as score and changes: the ids of those parts that differ from the best, by where the best one's
        start and stop.

        Parts are independent, and a segmentation among the n best can only change parts whose second
        best costs least. So the search runs in at most n - 1 parts of a text, however long it is."""
        counts, codes, distinct = self.parts(pa.array(texts, pa.string()))
        if len(self.known) + len(distinct) > REMEMBERED:
            self.forget()
        fresh = [p for p in distinct if p not in self.known]
        fresh.sort(key=len)  # long parts come alone
        slices = np.cumsum([len(p) if len(p) <= LONG else 2 * TOGETHER for p in fresh]) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(fresh)]
        found = [self.best_paths, *(self.paths(fresh[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b)]
        self.best_paths = total, gap, sizes, pieces, own_sizes, own_pieces = [np.concatenate([f[i] for f in found]) for i in range(6)]
        self.known |= zip(fresh, range(len(self.known), len(self.known) + len(fresh)))
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        bounds, own_bounds = np.r_[0, np.cumsum(sizes)], np.r_[0, np.cumsum(own_sizes)]

        def joined(bounds: np.ndarray, pieces: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = bounds[codes + 1] - bounds[codes]
            return sizes, pieces[np.repeat(bounds[codes] - np.r_[0, np.cumsum(sizes)][:-1], sizes) + np.arange(sizes.sum())]

        result = []
        for text, own_codes in zip(texts, np.split(codes, np.cumsum(counts)[:-1])):
            codes = number[own_codes]
            sizes, ids = joined(bounds, pieces, codes)
            # blanks side by side may share a piece; else the model's ids are those of the parts
            odd = ("  " in text or text[:1] == " " or text[-1:] == " ") and SPACE not in text
            own = np.array(self.model.encode(text), np.int64) if odd else joined(own_bounds, own_pieces, codes)[1]
            stops = np.cumsum(sizes).tolist()
            gaps = gap[codes]
            least = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) >= n > 1 else np.arange(len(gaps))
            ways: list[tuple[float, dict[tuple[int, int], list[int]]]] = [(float(total[codes].sum()), {})]
            for i in sorted(least.tolist(), key=gaps.__getitem__) if n > 1 else []:
                if not np.isfinite(gaps[i]) or len(ways) == n and ways[0][0] - gaps[i] <= ways[-1][0]:
                    break
                others = self.search(distinct[own_codes[i]], n)
                place = (stops[i] - int(sizes[i]), stops[i])
                best = ids[slice(*place)].tolist()  # of equally good ones, the search may find another first
                options = [(0.0, {}), *[(score - others[0][0], {place: found}) for score, found in others if found != best][: n - 1]]
                ways = heapq.nlargest(n, ((a + b, x | y) for a, x in ways for b, y in options), key=lambda w: w[0])
            result.append((own, ids, ways))
        return result

    def own(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of the model's own ids for each part, and all these ids. It reads a space sign in the
        text as a blank, and a blank alone as nothing; such parts get their best path, from which the text can be
        told again."""
        found = self.model.encode([p[1:] for p in parts])
        for i, part in enumerate(parts):
            if LITERAL in part or part == SPACE:
                found[i] = self.search(part, 1)[0][1]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.int64)

    def paths(self, parts: list[str]) -> tuple[np.ndarray, ...]:
        """Of each part the best score, how much less the second best is, and the number of ids on the
        best path, with all these ids; then the same of the model's own ids."""
        if len(parts) == 1 and len(parts[0]) > LONG:  # the steps below pay for many parts at once
            ways = self.search(parts[0], 2)
            return (np.array([ways[0][0]]), np.array([ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf]), np.array([len(ways[0][1])]),
                    np.array(ways[0][1], np.int64), *self.own(parts))
        base, best, second, last, length = self.viterbi(parts)
        ends = base[1:] - 1
        at, steps = ends.copy(), []
        live = np.arange(len(parts))
        while len(live := live[at[live] > base[live]]):
            steps.append((live, at[live] - length[at[live]], last[at[live]]))
            at[live] = steps[-1][1]
        of, start, piece = (np.concatenate(x) for x in zip(*steps))
        by = np.argsort(start)  # positions rise with the part's number
        of, start, piece = of[by], start[by], piece[by]
        odd = np.flatnonzero(piece < 0)
        if len(odd):
            each = [self.spelling(parts[o][s - base[o]]) for o, s in zip(of[odd].tolist(), start[odd].tolist())]
            counts = np.ones(len(piece), np.int64)
            counts[odd] = [len(x) for x in each]
            of, piece = np.repeat(of, counts), np.repeat(piece, counts)
            piece[piece < 0] = [i for x in each for i in x]
        return best[ends], best[ends] - second[ends], np.bincount(of, minlength=len(parts)), piece, *self.own(parts)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@cache
def segmenter(path: str) -> Segmenter:
    return Segmenter(path)


def changed(ids: np.ndarray, changes: dict[tuple[int, int], list[int]]) -> np.ndarray:
    """``ids`` with other ids in the given places."""
    parts, at = [], 0
    for (start, stop), new in sorted(changes.items()):
        parts += [ids[at:start], new]
        at = stop
    return np.concatenate([*parts, ids[at:]]).astype(np.int32)


def encoded_texts(docs: DataFrame, model: str, n: int = BEST) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n`` ``segmentations`` (fewer if there are no more)
    with ``score`` and ``ids``; the number of ids of the first one, and whether decoding these gives the
    text again. ``model`` is a SentencePiece file.

    The first segmentation is the model's own encoding. The others are the best of all others, best
    first; for a model made by merging, which has no scores for whole texts, these are estimates. A
    null text is an empty one, which has one segmentation, without pieces; repeated rows get a row each,
    a null id is carried along, other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = segmenter(model)
        spelled = pa.array(tool.text, pa.binary())
        for batch in text_batches(batches, "text", BATCH_BYTES):
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            each, scores, counts = [], [], []
            for own, best, ways in tool.encode(texts.to_pylist(), n):
                others = [(score, ids) for score, changes in ways if not np.array_equal(ids := changed(best, changes), own)][: n - 1]
                each += [own, *(ids for _, ids in others)]
                scores += [float(tool.worth[own].sum()), *(score for score, _ in others)]
                counts.append(1 + len(others))
            flat = lists([len(x) for x in each], pa.array(np.concatenate(each).astype(np.int32)))
            first = flat.take(pa.array(np.cumsum([0, *counts[:-1]])))
            again = pc.binary_join(lists(first.value_lengths(), spelled.take(first.flatten())), b"")
            blank = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")  # what a text starts with for the model
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), first.value_lengths().cast(pa.int64()),
                 pc.equal(again, pc.binary_join_element_wise(blank, texts, "").cast(pa.binary())),
                 lists(counts, pa.StructArray.from_arrays([pa.array(scores, pa.float64()), flat], ["score", "ids"]))],
                ["doc_id", "n_pieces", "round_trip", "segmentations"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pieces long, round_trip boolean, segmentations array<struct<score: double, ids: array<int>>>")


def lists(sizes: list[int] | pa.Array, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.asarray(sizes, np.int64))], pa.int32()), values)


def decoded_texts(rows: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``rows`` (``doc_id``, ``ids``). Null ids give a null text; bytes
    that are no UTF-8 become replacement characters."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model)
        for batch in batches:
            texts = [own.decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def default_model() -> str:
    """MODEL in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
