"""Byte-level BPE as a finite-state transducer that is determinised while it runs.

A list of tokens is what BPE makes of a text just when every two neighbours
are what BPE makes of the two alone. So a machine can read a text byte by byte:
each of its paths has a last finished token and the start of the next one, and a
token may be finished only if it can follow the one before. After every byte
exactly one path has nothing unfinished.

The machine is made deterministic as texts need it. A state is the set of all
paths that are still open, each with the tokens on which they do not agree yet.
Tokens that all paths share are emitted at once, so output lags behind by no
more than the longest token. States and distinct pieces of text are remembered
up to a limit and then forgotten together.

Decoding keeps the bytes of an unfinished character until the next tokens
complete it, so ids may come in slices of any size.
"""

from __future__ import annotations

import codecs
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.bpe import id_lists
from cadence.llm.common import add_columns, quoted

# How this family of vocabularies cuts a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 600_000  # distinct pieces and states remembered at a time
KNOWN_STATES = 200_000
FEW = 40  # ways to go on that a path may list
NEVER = 1 << 62
BYTES = [bytes([b]) for b in range(256)]


def load_ranks(path: str) -> str:
    """The text of a rank file, one base64 token and its rank a line."""
    with open(path, encoding="ascii") as f:
        return f.read()


class Vocabulary:
    """Tokens by rank, and which token may follow which."""

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.begins = self._begins()
        self.edges = cache(self._edges)
        self.follows = cache(self._follows)

    def _begins(self) -> dict[bytes, tuple[int | None, tuple[int, ...] | None]]:
        """For each start of a token: the token that ends there, and the longer ones unless they are many."""
        longer: dict[bytes, list[int]] = {token: [] for token in self.ranks}
        for token, rank in self.ranks.items():
            for n in range(1, len(token)):
                longer.setdefault(token[:n], []).append(rank)
        return {x: (self.ranks.get(x), tuple(found) if len(found) <= FEW else None) for x, found in longer.items()}

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """What stands at the left and at the right end of a token while it is merged, and the rank that ends it.

        None if merges of its bytes do not lead to the token.
        """
        parts = [bytes([b]) for b in self.tokens[token]]
        left, right = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == NEVER:
                return None
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append(parts[0])
            if at == len(parts) - 1:
                right.append(parts[-1])
        return tuple([(x, self.ranks[y]) for x, y in zip(side, side[1:])] + [(side[-1], NEVER)] for side in (left, right))

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether BPE leaves the two apart; ``before`` is None at the start of a piece."""
        own = self.edges(token)
        if own is None or before is None:
            return own is not None
        left, right = self.edges(before)[1], own[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                return False  # a merge across the border comes first
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1


class Transducer:
    """Token ids of single pieces of text.

    An open path is what may finish the token at hand, the bytes read of it, and
    the tokens before it that are not certain yet. What may finish it is a tuple of
    tokens or, while those would be many, the token before, which limits them.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        start = ((None, b"", ()),)
        self.numbers = {start: 0}
        self.paths = [start]
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after ``byte`` and the tokens that are certain by then."""
        begins, follows, tokens = self.vocabulary.begins, self.vocabulary.follows, self.vocabulary.tokens
        paths, finished = [], None
        for choice, begun, waiting in self.paths[state]:
            begun += BYTES[byte]
            if type(choice) is tuple:
                choice = [t for t in choice if tokens[t].startswith(begun)]
                done = next((t for t in choice if len(tokens[t]) == len(begun)), None)
                choice = tuple([t for t in choice if t != done])
            elif begun not in begins:
                continue
            else:
                done, longer = begins[begun]
                if done is not None and (finished or not follows(choice, done)):
                    done = None
                if longer is not None:
                    choice = tuple([t for t in longer if follows(choice, t)])
            if choice != ():
                paths.append((choice, begun, waiting))
            if done is not None:
                finished = (done, b"", (*waiting, done))
        paths.append(finished)
        first, shared = paths[0][2], 0
        while shared < len(first) and all([p[2][shared : shared + 1] == first[shared : shared + 1] for p in paths]):
            shared += 1
        if shared:
            paths = [(choice, begun, waiting[shared:]) for choice, begun, waiting in paths]
        after = tuple(paths)
        number = self.numbers.setdefault(after, len(self.paths))
        if number == len(self.paths):
            self.paths.append(after)
            self.moves.append({})
        self.moves[state][byte] = found = (number, first[:shared])
        return found

    def __call__(self, piece: bytes) -> list[int]:
        if piece in self.vocabulary.ranks:  # a piece that is a token is never taken apart
            return [self.vocabulary.ranks[piece]]
        if len(self.paths) > KNOWN_STATES:
            self._forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            state, certain = moves[state].get(byte) or self._move(state, byte)
            if certain:
                out += certain
        out += self.paths[state][-1][2]
        return out


class _Pieces(dict):
    """Little-endian 32-bit ids of pieces, made when first asked for."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = np.array(self.transducer(piece.encode()), "<u4").tobytes()
        return found


class ByteEncoder:
    """Encodes and decodes whole texts with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: str, split: str = SPLIT) -> None:
        self.vocabulary = Vocabulary(ranks)
        self.pieces = _Pieces(Transducer(self.vocabulary))
        self.cut = regex.compile(split).findall

    def encode(self, text: str) -> np.ndarray:
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces.clear()
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.cut(text))), "<u4")

    def text_of(self, slices: Iterator[list[int]]) -> Iterator[str]:
        """The text of ids that come in slices; a character split between two comes with the later one.

        Bytes that are no UTF-8 become replacement characters.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in slices:
            yield reader.decode(b"".join(map(self.vocabulary.tokens.__getitem__, ids)))
        yield reader.decode(b"", True)

    def decode(self, ids: list[int], slice_ids: int = 4096) -> str:
        return "".join(self.text_of(ids[at : at + slice_ids] for at in range(0, len(ids), slice_ids)))


@cache
def _encoder(ranks: str) -> ByteEncoder:
    """One per worker process, so that later tasks find the states and pieces of earlier ones."""
    return ByteEncoder(ranks)


def map_encoder(
    docs: DataFrame,
    ranks: str,
    source: str,
    fields: list[tuple[str, T.DataType]],
    make: Callable[[ByteEncoder, list], list[pa.Array]],
) -> DataFrame:
    """``docs`` plus ``fields``, made with an encoder from the values of the column ``source``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one rank file of about a MB
    return add_columns(docs, [F.col(quoted(source))], fields, lambda values: make(_encoder(shared.value), values))


def encode_bytes(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids``, the ids of the whole text without special tokens.

    A null or empty text has no tokens. A column of that name is replaced.
    """
    field = ("token_ids", T.ArrayType(T.IntegerType()))
    return map_encoder(docs, ranks, text_col, [field], lambda e, texts: [id_lists([e.encode(t or "") for t in texts])])


def decode_bytes(docs: DataFrame, ranks: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` plus ``decoded_text``; null or no ids decode to an empty text. A column of that name is replaced."""
    field = ("decoded_text", T.StringType())
    return map_encoder(docs, ranks, ids_col, [field], lambda e, rows: [pa.array([e.decode(r or []) for r in rows], pa.string())])
