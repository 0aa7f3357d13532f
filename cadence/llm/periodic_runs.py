"""Periodic stretches of words, found in a grammar of the text.

A run is a stretch that repeats its first ``period`` words over and over. Texts are
compressed by Re-Pair: the most frequent pair of neighbours becomes a symbol of
its own until no pair is left twice. A run lies across the border between the
two halves of some symbol, so it is enough to search at that border, once for each
symbol however often it occurs. The runs found are moved to all places where
the symbol stands, and those that are parts of one run are merged.

In a run of four periods or more every pair of neighbouring words occurs at least
three times. Texts are therefore cut where a rarer pair stands, which no run can cross,
and only what is left, mostly little, is compressed.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import add_columns, quoted
from cadence.llm.shingles import WordHasher, mix

LEAST_WORDS, LEAST_PERIODS = 6, 4


class Symbol(NamedTuple):
    """Two neighbours taken as one, by their numbers; ``start:stop`` is the first place where they stand."""

    left: int
    right: int
    start: int
    middle: int
    stop: int


def grammar(words: list[int]) -> tuple[list[Symbol], list[tuple[int, int]]]:
    """Re-Pair: the symbols, numbered from -1 downwards, and the text as (symbol or word, place)."""
    n = len(words)
    symbols: list[Symbol] = []
    at = [*words, None]  # the symbol that starts at each place; None inside a symbol and at the end
    after, before = list(range(1, n + 2)), list(range(-1, n))
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapify(queue)
    while queue:
        count, pair = heappop(queue)
        free, found = 0, []
        for i in places[pair]:
            if i >= free and (at[i], at[after[i]]) == pair:
                found.append(i)
                free = after[i] + 1
        places[pair] = found
        if len(found) < 2:
            continue
        if len(found) < -count:  # others may be more frequent by now
            heappush(queue, (-len(found), pair))
            continue
        number = -1 - len(symbols)
        symbols.append(Symbol(*pair, found[0], after[found[0]], after[after[found[0]]]))
        fresh = defaultdict(list)
        for i in found:
            gone = after[i]
            after[i] = end = after[gone]
            before[end], at[i], at[gone] = i, number, None
            if before[i] >= 0:
                fresh[at[before[i]], number].append(before[i])
            if at[end] is not None:
                fresh[number, at[end]].append(i)
        for new, starts in fresh.items():
            if len(starts) > 1:
                places[new] = sorted(set(starts))
                heappush(queue, (-len(places[new]), new))
    text, i = [], 0
    while i < n:
        text.append((at[i], i))
        i = after[i]
    return symbols, text


def _alike(words: np.ndarray, i: int, j: int, most: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, up to ``most``."""
    done, step = 0, 8
    while done < most:
        step = min(step, most - done)
        same = words[i + done : i + done + step] == words[j + done : j + done + step]
        if not same.all():
            return done + int(same.argmin())
        done += step
        step *= 4
    return most


def _squares(words: np.ndarray, back: np.ndarray, start: int, middle: int, stop: int) -> set[tuple[int, int, int]]:
    """Stretches (start, stop, period) that hold two periods from ``middle`` on; ``back`` is ``words`` in reverse."""
    found, period = set(), 1
    again = np.flatnonzero(words[middle + 1 : middle + (stop - middle) // 2 + 1] == words[middle]) + 1
    for q in again.tolist():
        if q < period:
            continue
        right = _alike(words, middle, middle + q, stop - middle - q)
        if right >= q:
            mirrored = len(words) - middle
            left = _alike(back, mirrored, mirrored - q, middle - start)
            found.add((middle - left, middle + q + right, q))
            period = (q + right) // 2 + 1  # shorter ones repeat this period
    return found


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, stop, period) of word numbers, by start and period."""
    back, n = words[::-1].copy(), len(words)
    symbols, text = grammar(words.tolist())
    level = [(x, start, stop) for (x, start), (_, stop) in zip(text, [*text[1:], (0, n)])]
    while len(level) > 1:  # what is left of the text becomes symbols too: neighbours pairwise, up to one for all of it
        joined = []
        for (x, start, middle), (y, _, stop) in zip(level[::2], level[1::2]):
            symbols.append(Symbol(x, y, start, middle, stop))
            joined.append((-len(symbols), start, stop))
        level = joined + level[len(level) - len(level) % 2 :]
    own: list[list[tuple[int, int, int]]] = []
    holds: list[bool] = []
    for s in symbols:
        found = set()
        if s.stop - s.start >= LEAST_WORDS:
            found = _squares(words, back, s.start, s.middle, s.stop)
            found |= {(n - b, n - a, q) for a, b, q in _squares(back, words, n - s.stop, n - s.middle, n - s.start)}
        found = [(a, b, q) for a, b, q in found if b - a >= max(LEAST_WORDS, LEAST_PERIODS * q)]
        own.append(found)
        holds.append(bool(found) or any(x < 0 and holds[-1 - x] for x in (s.left, s.right)))
    everywhere, todo = set(), [(level[0][0], 0)] if n > 1 else []
    while todo:
        x, place = todo.pop()
        if x < 0 and holds[-1 - x]:
            s = symbols[-1 - x]
            everywhere.update((q, a + place - s.start, b + place - s.start) for a, b, q in own[-1 - x])
            todo += [(s.left, place), (s.right, place + s.middle - s.start)]
    merged: list[list[int]] = []
    for q, a, b in sorted(everywhere):
        if merged and merged[-1][2] == q and a + q <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b, q])
    return sorted(map(tuple, merged))


def _runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, stop, period) of each text."""
    starts = np.cumsum([0, *map(len, texts)])
    words, bounds = WordHasher(ignore_case=False)(np.frombuffer(b"".join(texts), np.uint8), starts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(words) < LEAST_WORDS:
        return out
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    pairs = mix(mix(words[:-1] + text[:-1]) + words[1:])
    _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.zeros(len(words) + 1, bool)
    often[1:-1] = (times[which] >= LEAST_PERIODS - 1) & (text[1:] == text[:-1])
    edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
    for a, b in edges[edges[:, 1] - edges[:, 0] >= LEAST_WORDS - 1].tolist():
        _, numbers = np.unique(words[a : b + 1], return_inverse=True)
        n = int(text[a])
        shift = a - int(bounds[n])
        out[n] += [(start + shift, stop + shift, q) for start, stop, q in runs_of(numbers)]
    return out


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words that are in no run after its first period, with one blank between them."""
    words = text.split()
    if runs:
        again = bytearray(len(words))
        for start, stop, period in runs:
            again[start + period : stop] = b"\1" * (stop - start - period)
        words = [w for w, gone in zip(words, again) if not gone]
    return b" ".join(words)


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``runs``, an array of (start, length, period) by start and period, and ``collapsed_text``.

    Words are separated by ASCII white space, compared exactly and numbered from 0.
    A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times its smallest
    period, and no word beside it continues it. ``collapsed_text`` keeps the
    first period of each run, with one blank between words. Defined cases:

    * null, empty and blank texts have no runs and an empty ``collapsed_text``;
    * runs of different periods may overlap; a word goes if any of them repeats it;
    * columns with the new names are replaced.
    """
    text = F.coalesce(F.col(quoted(text_col)), F.lit("")).cast("binary")
    names = ("start", "length", "period")
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))

    def make(texts: list[bytes]) -> list[pa.Array]:
        found = _runs(texts)
        rows = [[dict(zip(names, (a, b - a, q))) for a, b, q in runs] for runs in found]
        return [pa.array(rows, kind), pa.array(map(_without_repeats, texts, found), pa.binary()).cast(pa.string())]

    struct = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return add_columns(docs, [text], [("runs", T.ArrayType(struct)), ("collapsed_text", T.StringType())], make)


def strongest(runs: Column) -> Column:
    """The run with most periods, the first of equal ones; null if there is none."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
