"""Shingle sets and their one-permutation sketches, computed on Arrow batches.

All texts of a batch are hashed together as one byte array; a word's hash is a
difference of running polynomial sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = 0xFFFFFFFFFFFFFFFF


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes of white-space separated words, by default with A to Z lowered."""

    def __init__(self, ignore_case: bool = True) -> None:
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        lower = np.arange(256)
        lower[65:91] += 32 * ignore_case
        self.word = ~space
        self.values = mix(lower.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) <= n:
            step, back = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            step[0] = back[0] = 1
            self.powers, self.inverses = np.cumprod(step), np.cumprod(back)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in ``data``, and how many words come before each text.

        ``starts`` has the offset of each text and, last, the total length.
        """
        n = len(data)
        self._grow(n)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.word[data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = starts[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        glued = cuts[inside[cuts] & inside[cuts + 1]]  # words of two texts that touch
        first[glued] = True
        last[glued - 1] = True
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * self.inverses[begin])
        return hashes, np.searchsorted(begin, starts)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, k: int) -> list[np.ndarray]:
    """The sorted distinct ``k``-word shingles of each text; all its words as one if there are fewer."""
    n = max(0, len(words) - k + 1)
    run = np.zeros(n, np.uint64)
    for j in range(k):
        run = run * np.uint64(_BASE) + words[j : j + n]
    run = mix(run)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= k:
            s = np.sort(run[a : b - k + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = int(b - a)
            for w in words[a:b].tolist():
                whole = (whole * _BASE + w) & _U64
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band keys of non-empty sets from one permutation, densified.

    The hash range is cut into ``bands * rows`` bins and each bin keeps its
    smallest hash. An empty bin copies the bin that a sequence of hashes of its
    own number finds first among the filled ones; as the sequence is the same
    for every set, equal bins stay as likely as the sets are similar.
    """
    bins = bands * rows
    edges = np.array([-(-(j << 64) // bins) for j in range(bins)], np.uint64)
    values, filled = np.zeros((len(sets), bins), np.uint64), np.zeros((len(sets), bins), bool)
    for i, s in enumerate(sets):
        at = np.append(np.searchsorted(s, edges), len(s))
        filled[i] = at[1:] > at[:-1]
        values[i, filled[i]] = s[at[:-1][filled[i]]]
    doc, empty = np.nonzero(~filled)
    attempt = 0
    while len(doc):
        attempt += 1
        donor = mix(empty.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt << 32)) % np.uint64(bins)
        found = filled[doc, donor]
        values[doc[found], empty[found]] = values[doc[found], donor[found]]
        doc, empty = doc[~found], empty[~found]
    keys = np.zeros((len(sets), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        keys = keys * np.uint64(_BASE) + values[:, r::rows]
    return mix(keys)


def chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches of about a MB each, with their texts as bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to
