"""Infilling examples against plain string work, and back to the exact text."""

import random
from hashlib import sha256

import pytest

from cadence.llm import infilling


def expected(text, key):
    text = text or ""
    h = sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_string_slices_and_are_restored(spark):
    rng = random.Random(1)
    parts = ["a", "é", "中", "🙂", " ", "\n", "<", "P>", ">", "<P", "word "]
    rows = [(n, "".join(rng.choice(parts) for _ in range(rng.randrange(0, 40))), "x") for n in range(600)]
    rows += [(700, None, None), (701, "", "x"), (None, "no id", "x"), (702, "has <M> in it", "x"), (5, rows[5][1], "again"), (703, "long " * 200_000, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, FORM string")
    got = infilling.restore(infilling.rearrange(table)).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        key = f"1:{'' if r.doc_id is None else r.doc_id}"
        assert (r.form, r.prefix_chars, r.middle_chars, r.infill_text) == expected(r.text, key)
        assert r.restored_text == (r.text or "") and r.n == len(r.text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.restore(infilling.rearrange(table)).count() == 0


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_pair_of_cuts_is_undone(form):
    text = b"<P a<S"
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            assert infilling.put_back(infilling.arrange(text, a, b, form), form) == text
