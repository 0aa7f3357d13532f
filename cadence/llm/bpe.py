"""BPE encoding by distinct stretches, with long stretches joined from halves.

A text is cut at its spaces, where no merge can cross; a text with spaces
inside longer white space, where one can, is encoded whole. Each distinct
stretch between spaces is encoded once per task and looked up afterwards. A stretch
that is long and has no space to cut at is halved again and again; the halves
are encoded together in one parallel batch and then concatenated pairwise: a
window around the join is encoded anew and grows until its first token is the
left side's token there and one of its later tokens is also the right side's.
From a common token on, both sides continue alike, so the result is exactly
that of encoding the stretch in one piece.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import quoted

CHUNK_CHARS = 1_000_000
SEPARATOR = "\x01"
CUT = "\x1f"
# A full stop or comma after a letter and before a space is a token of its own.
STOPS = re.compile(f"(?<=[a-z])([.,])(?={CUT}|$)")
SPACE_MARK = "\u0120"  # how byte-level models write a space
# A space between other white space: the only place where a token can hold a space past its start.
INSIDE = re.compile(r" (?=\s)(?<=\s )")
MARKS = re.compile("[\u0300-\u036f]")  # holds all marks that can be composed with a letter from A to Z
KNOWN_LIMIT = 600_000  # distinct stretches remembered at a time; a full table starts anew


def load_spec(path: str) -> str:
    """The text of a tokenizer file, read once on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Piece:
    """Tokens of a part of a stretch with their character spans."""

    def __init__(self, ids: np.ndarray, begin: np.ndarray, end: np.ndarray, start: int, stop: int) -> None:
        self.ids, self.begin, self.end, self.start, self.stop = ids, begin, end, start, stop

    def clean(self) -> np.ndarray:
        """Tokens that start where the one before has ended (a character may have several)."""
        out = np.ones(len(self.ids), bool)
        out[1:] = self.begin[1:] >= self.end[:-1]
        return out


class Encoder:
    """Encodes texts just as the tokenizers library does without adding special tokens.

    ``leading_space`` says whether the model keeps a space as the start of the
    next token (byte-level models) or drops white space. ``leaf`` is the number
    of characters up to which a stretch is encoded in one piece.
    """

    def __init__(self, spec: str, leading_space: bool, leaf: int = 32) -> None:
        # Spark already runs a task on every core; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        specials = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.apart = re.compile("|".join(re.escape(x) for x in [*specials, SEPARATOR]))
        self.heads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.heads[[n for token, n in self.tokenizer.get_vocab().items() if token[0] == SPACE_MARK]] = True
        self.separator_id = self._whole([SEPARATOR])[0][0]
        self.lowers = '"Lowercase"' in json.dumps(json.loads(spec)["normalizer"])
        self.composes = '"NFC"' in json.dumps(json.loads(spec)["normalizer"])
        self.pieces = None
        if json.loads(spec)["decoder"] is None:  # then decoding writes the tokens with blanks between them
            self.pieces = [self.tokenizer.id_to_token(n) for n in range(self.tokenizer.get_vocab_size())]
        self.leading_space, self.leaf = leading_space, leaf
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _short(self, texts: list[str]) -> list[np.ndarray]:
        """Many stretches as a few long texts, taken apart again at their first tokens or at a separator."""
        apart = "" if self.leading_space else f" {SEPARATOR} "
        joined = [apart.join([*texts[at : at + 5000], ""]) for at in range(0, len(texts), 5000)]
        out: list[np.ndarray] = []
        for text in joined:
            ids = self._whole([text])[0]
            if self.leading_space:
                cuts = np.append(np.flatnonzero(self.heads[ids]), len(ids))
                begin, end = cuts[:-1], cuts[1:]
            else:
                end = np.flatnonzero(ids == self.separator_id)
                begin = np.concatenate(([0], end[:-1] + 1))
            out += [ids[a:b] for a, b in zip(begin.tolist(), end.tolist())]
        return out

    def _pieces(self, spans: list[tuple[str, int, int]]) -> list[Piece]:
        found = self.tokenizer.encode_batch([s[a:b] for s, a, b in spans], add_special_tokens=False)
        out = []
        for e, (_, a, b) in zip(found, spans):
            spread = np.array(e.offsets, np.int64).reshape(-1, 2) + a
            out.append(Piece(np.array(e.ids, np.uint32), spread[:, 0], spread[:, 1], a, b))
        return out

    def _join(self, text: str, left: Piece, right: Piece) -> Piece:
        reach = self.leaf // 4
        while True:
            i = int(np.searchsorted(left.begin, left.stop - reach))
            ok = left.clean()
            while i > 0 and (i == len(ok) or not ok[i]):
                i -= 1
            start = left.start if i == 0 else int(left.begin[i])
            stop = min(right.start + reach, right.stop)
            window = self._pieces([(text, start, stop)])[0]
            if start == left.start and stop == right.stop:
                return window
            agree = i == 0 or (
                len(window.ids) > 0 and window.ids[0] == left.ids[i] and window.end[0] == left.end[i]
            )
            if agree and stop == right.stop:
                p, q = len(window.ids), len(right.ids)
            elif agree:
                p, q = self._common(window, right)
            else:
                p = q = -1
            if p >= 0:
                return Piece(
                    np.concatenate((left.ids[:i], window.ids[:p], right.ids[q:])),
                    np.concatenate((left.begin[:i], window.begin[:p], right.begin[q:])),
                    np.concatenate((left.end[:i], window.end[:p], right.end[q:])),
                    left.start,
                    right.stop,
                )
            reach *= 2

    @staticmethod
    def _common(window: Piece, right: Piece) -> tuple[int, int]:
        """A token that both have, with text on either side of it in the window."""
        ok, theirs = window.clean(), right.clean()
        for p in range(len(window.ids) - 2, 0, -1):
            if window.begin[p] <= right.start:
                break
            q = int(np.searchsorted(right.begin, window.begin[p]))
            if (
                ok[p]
                and ok[p + 1]
                and 0 < q < len(right.ids)
                and theirs[q]
                and right.begin[q] == window.begin[p]
                and right.end[q] == window.end[p]
                and right.ids[q] == window.ids[p]
            ):
                return p, q
        return -1, -1

    def long_stretches(self, texts: list[str]) -> list[np.ndarray]:
        """Texts without a place to cut, encoded as trees of halves."""
        if self.composes:  # parts of a composed text stay as they are, while marks on their own could change places
            texts = [unicodedata.normalize("NFC", text) for text in texts]
        spans, owner = [], []
        for n, text in enumerate(texts):
            parts = 1
            while len(text) / parts > self.leaf:
                parts *= 2
            edges = [len(text) * k // parts for k in range(parts + 1)]
            spans += [(text, a, b) for a, b in zip(edges[:-1], edges[1:])]
            owner += [n] * parts
        level: list[list[Piece]] = [[] for _ in texts]
        for n, piece in zip(owner, self._pieces(spans)):
            level[n].append(piece)
        for n, text in enumerate(texts):
            while len(level[n]) > 1:
                level[n] = [self._join(text, a, b) for a, b in zip(level[n][::2], level[n][1::2])]
        return [pieces[0].ids for pieces in level]

    def _learn(self, keys: list[str]) -> None:
        """Encode new stretches; a key with a leading space stands for the start of a text."""
        space = " " if self.leading_space else ""
        first = [k for k in keys if k[:1] == " "]
        later = [k for k in keys if k[:1] != " "]
        rare = [k for k in later if len(k) >= self.leaf]
        if self.leading_space:  # white space at the end could merge with the next stretch
            rare += [k for k in later if len(k) < self.leaf and k[-1:].isspace()]
        if self.apart.search(" ".join(later)):
            rare += [k for k in later if len(k) < self.leaf and self.apart.search(k)]
        if rare:
            rare = list(dict.fromkeys(rare))  # a key can be rare in two ways
            later = list(set(later).difference(rare))
        texts = [*[k[1:] for k in first], *[space + k for k in rare]]
        whole = [t for t in texts if len(t) <= self.leaf or self.apart.search(t)]
        halved = [t for t in texts if not (len(t) <= self.leaf or self.apart.search(t))]
        by_text = dict(zip([*whole, *halved], [*self._whole(whole), *self.long_stretches(halved)]))
        new = [*[by_text[t] for t in texts], *self._short([space + k for k in later])]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        begin = len(self.flat) + np.cumsum(lengths) - lengths
        at = len(self.known)
        self.known.update(zip([*first, *rare, *later], range(at, at + len(new))))
        self.starts, self.lengths = np.concatenate((self.starts, begin)), np.concatenate((self.lengths, lengths))
        self.flat = np.concatenate([self.flat, *new])
        if len(self.known) != len(self.lengths):
            raise AssertionError("a stretch was learnt twice")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        keys: list[str] = []
        bounds = [0]
        apart = {}
        for n, text in enumerate(texts):
            if CUT in text or (self.leading_space and ("  " in text or text[-1:] == " " or INSIDE.search(text))):
                apart[n] = text  # runs of white space are cut by rules of their own
                text = ""
            elif self.lowers and (text.isascii() or not MARKS.search(text)):  # some marks fit small letters only
                lowered = text.encode().lower().decode()  # A to Z only
                text = text if self.apart.search(lowered) else lowered
            parts = STOPS.sub(CUT + r" \1", text.replace(" ", CUT)).split(CUT)
            parts[0] = " " + parts[0]
            keys += parts
            bounds.append(len(keys))
        if len(self.known) > KNOWN_LIMIT:
            self._forget()
        fresh = set(keys).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        codes = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        lengths = self.lengths[codes]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.flat[np.repeat(self.starts[codes] - after[:-1], lengths) + np.arange(after[-1])]
        cuts = after[bounds].tolist()
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for n, found in zip(apart, self._whole(list(apart.values()))):
            out[n] = found
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The texts of token ids, special tokens included."""
        if self.pieces is not None:
            return [" ".join(map(self.pieces.__getitem__, x.tolist())) for x in ids]
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@cache
def shared_encoder(spec: str, leading_space: bool) -> Encoder:
    """One per worker process, so that later tasks know the stretches of earlier ones."""
    return Encoder(spec, leading_space)


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of about a million characters, each with its texts; null counts as empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        at = size = 0
        for n, t in enumerate(texts, start=1):
            size += len(t)
            if size >= CHUNK_CHARS or n == len(texts):
                yield batch.slice(at, n - at), texts[at:n]
                at, size = n, 0


def map_encoded(
    docs: DataFrame,
    spec: str,
    leading_space: bool,
    fields: list[T.StructField],
    make: Callable[[Encoder, list[np.ndarray]], list[pa.Array]],
    text_col: str = "text",
) -> DataFrame:
    """``docs`` plus columns made from the token ids of each text; columns of those names are replaced."""
    new = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in new]
    carried = docs.select(*[F.col(quoted(c)) for c in kept], F.col(quoted(text_col)).alias("text to encode"))
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one tokenizer file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, leading_space)
        for part, texts in text_slices(batches, "text to encode"):
            made = make(encoder, encoder.encode(texts))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], [*kept, *[f.name for f in fields]])

    schema = T.StructType([*[carried.schema[c] for c in kept], *fields])
    return carried.mapInArrow(run, schema)


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encode_documents(docs: DataFrame, spec: str, leading_space: bool, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids``; a null text has no tokens."""
    field = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return map_encoded(docs, spec, leading_space, [field], lambda _, ids: [id_lists(ids)], text_col)


def decode_documents(docs: DataFrame, spec: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` plus ``decoded_text``, special tokens included; null ids decode to an empty text."""
    kept = [c for c in docs.columns if c.lower() != "decoded_text"]
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = tokenizer.decode_batch([x or [] for x in part.column(ids_col).to_pylist()], False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, "decoded_text"])

    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("decoded_text", T.StringType())])
    return docs.select(*[F.col(quoted(c)) for c in kept]).mapInArrow(run, schema)
