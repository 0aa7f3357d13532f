"""The transducer against the tiktoken library, and its decoder on slices of any size."""

import os
import random
from base64 import b64decode

import pytest
import tiktoken

from cadence.llm import byte_transducer


@pytest.fixture(scope="module")
def ranks():
    return byte_transducer.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    pairs = (line.split() for line in ranks.splitlines())
    table = {b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("own", pat_str=byte_transducer.SPLIT, mergeable_ranks=table, special_tokens={})


def made_up(library, count):
    rng = random.Random(2)
    tokens = [library.decode_single_token_bytes(n) for n in range(50_000)]
    parts = ["a", "A", "é", "中", "🙂", "́", " ", "  ", "\n", "'s", "\x1c", "\x85", "　", "1", "ing", "<|endoftext|>"]
    for n in range(count):
        yield "".join(rng.choice("ab") for _ in range(rng.randrange(40)))
        yield "".join(rng.choice("=-_*. \n") for _ in range(rng.randrange(90)))
        yield b"".join(rng.choice(tokens) for _ in range(rng.randrange(6))).decode("utf-8", "ignore")
        yield "".join(rng.choice(parts) for _ in range(rng.randrange(30)))


def test_ids_equal_the_library(ranks, library):
    encoder = byte_transducer.ByteEncoder(ranks)
    for text in [*made_up(library, 3000), "a" * 50_000, "ab" * 9999]:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_forgetting_changes_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_transducer, "KNOWN_STATES", 50)
    monkeypatch.setattr(byte_transducer, "KNOWN_PIECES", 20)
    encoder = byte_transducer.ByteEncoder(ranks)
    for text in made_up(library, 200):
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_tokens_come_out_before_the_piece_ends(ranks):
    run = byte_transducer.Transducer(byte_transducer.Vocabulary(ranks))
    run(b"xq" * 500)
    assert max(len(waiting) for paths in run.paths for _, _, waiting in paths) < 100


def test_decoding_in_slices_joins_split_characters(ranks, library):
    encoder = byte_transducer.ByteEncoder(ranks)
    text = "née 中文 🙂🙂 end"
    ids = library.encode_ordinary(text)
    for size in (1, 2, 3, 100):
        assert encoder.decode(ids, size) == text
    assert encoder.decode(ids[:-3][:9], 1) == library.decode(ids[:-3][:9])


def test_documents_round_trip(spark, ranks, library):
    rows = [(1, "Some text, with é and 中文.", "x"), (2, None, "x"), (3, "", None), (None, "  blanks  ", "x"), (1, "again\n\n", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, Token_IDS string")
    back = byte_transducer.decode_bytes(byte_transducer.encode_bytes(table, ranks), ranks).collect()
    assert sorted((r.text or "", r.token_ids, r.decoded_text) for r in back) == sorted(
        (t or "", library.encode_ordinary(t or ""), t or "") for _, t, _ in rows
    )
    assert byte_transducer.encode_bytes(table.limit(0), ranks).count() == 0
