"""Corpus operators against brute force on small made-up rows."""

import json
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm import (
    bpe,
    decontaminate,
    language_id,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_rules,
    shard_slots,
    token_archive,
)
from cadence.sources.storage import scratch_path

DOCS = "doc_id long, text string, row string, n_words string"
# Made up for the tests: odd rows that every operator has to survive.
ODD = [(None, "a b c d e f g h i j k l m n", "x", "y"), (90, None, None, None), (91, "", "", ""), (92, " \n\t ", None, "z")]


def docs(spark, texts, odd=True):
    return spark.createDataFrame([(n, t, "r", "w") for n, t in enumerate(texts)] + (ODD if odd else []), DOCS)


def words(rng, n, size=40):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_line_dedup_removes_later_windows_only(spark):
    rng = random.Random(1)
    lines = [f"line {n}" for n in range(12)]
    texts = ["\n".join(rng.choice(lines + [""]) for _ in range(rng.randrange(1, 15))) for _ in range(60)]
    texts[0] = "\n".join(lines)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        rows = text.split("\n")
        at = [i for i, x in enumerate(rows) if x.strip()]
        gone = set()
        for j in range(len(at) - 2):
            window = tuple(rows[i] for i in at[j : j + 3])
            if window in seen:
                gone |= {*range(at[j], at[j + 3] if j + 3 < len(at) else len(rows))}
            seen.add(window)
        expected[n] = ("\n".join(x for i, x in enumerate(rows) if i not in gone), len(gone))
    assert {n: (got[n].text, got[n].n_lines_removed) for n in expected} == expected
    assert got[90].text is None and got[92].text == " \n\t " and got[0].row == "r"


def test_line_dedup_takes_a_long_text_of_few_lines_as_one_window(spark):
    one, two, few = (" ".join(f"{c}{n}" for n in range(size)) for c, size in (("a", 51), ("b", 30), ("c", 50)))
    texts = [f"x\n{one}\n{two}\n{two}\n{few}", one, f"\n{two}\n\n{two}", few, f"{one}\nnew", f"{two}\n{one}", f"{two}\n{one}"]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [got[n].n_lines_removed for n in range(len(texts))] == [0, 1, 3, 0, 0, 0, 2]
    assert [got[n].text for n in (1, 2, 6)] == ["", "", ""] and got[90].text is None


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randrange(0, 60), 4) + rng.choice(["", "\nx\nx", " #$ <"]) for _ in range(80)]
    got = {r.doc_id: r for r in quality_rules.quality_ledger(docs(spark, texts)).collect()}
    for n, text in enumerate(texts):
        w = text.split()
        count = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        hit = {i + k for i in range(len(w) - 4) if count[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (got[n].n_words, got[n].n_repeat_words) == (len(w), len(hit))
        assert got[n].n_dup_lines == len(lines) - len(set(lines))
        assert got[n].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert got[90].n_words == 0 and got[90].failed_rules == quality_rules.mask(["too_few_words"])


def test_ablations_count_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(1,), (2,), (3,), (0,), (1,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(ledger, "base-1").collect()}
    assert got == {"too_few_words": (3, 2), "repeated_words": (2, 1)}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    items = [words(rng, n) for n in (1, 2, 3, 6, 12, 13, 20, 30)] + ["", None]
    items.append(items[6])
    texts = [words(rng, rng.randrange(0, 50)) for _ in range(60)]
    for n in range(0, 60, 3):
        texts[n] += " É, " + rng.choice(items[:8]).upper() + " " + words(rng, 5)
    bench = spark.createDataFrame([(n, t) for n, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.contamination(docs(spark, texts), bench)
    got = {r.doc_id: r for r in found.collect()}
    for n, text in enumerate(texts):
        lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        w, hit, ids = lower(text), set(), set()
        for item, item_text in enumerate(items):
            v = lower(item_text)
            size = min(len(v), 13)
            windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    ids.add(str(item))
        assert (int(got[n].n_words), got[n].n_hit, got[n]["items"]) == (len(w), len(hit), sorted(ids))
    assert int(got[90].n_words) == 0 and not got[90].contaminated


def test_empty_benchmark_hits_nothing(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs(spark, ["a b c"]), bench).where("contaminated or n_hit > 0").count() == 0


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for family in range(12):
        base = words(rng, 80, 5000).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += ["One", "one", "two"]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs(spark, texts), words=2).collect()}
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or {tuple(w)})
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [got[n].component_id for n in range(len(texts))] == root
    assert [got[n].n_shingles for n in range(len(texts))] == [len(s) for s in sets]
    assert got[90].component_id == 90 and got[91].component_id == 91 and got[None].component_id is None


def test_links_between_distant_copies_of_one_text(spark):
    # Made-up copies with up to a fifth of their words changed or left out; some only link to each other.
    rng = random.Random(12)
    base = words(rng, 120, 10**6).split()
    texts, last = [], base
    for n in range(160):
        copy = list(last if n % 5 == 4 else base)
        for _ in range(rng.randrange(0, 22 if n % 5 < 4 else 4)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(9999)}"
        del copy[: rng.choice([0, 0, 9])]
        texts.append(" ".join(copy))
        last = copy
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs(spark, texts, odd=False), words=1).collect()}
    sets, root = [set(t.split()) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 3 and got == dict(enumerate(root))


def test_similar_pairs_are_found_among_pages_of_one_template(spark):
    # Made-up pages: any two are 77% similar by their template, the two of a pair 80.2%.
    texts = []
    for n in range(300):
        own = [f"pair{n // 2}x{k}" for k in range(4)] + [f"page{n}x{k}" for k in range(22)]
        texts.append(" ".join([f"template{k}" for k in range(174)] + own))
    groups = near_duplicates.near_duplicate_groups(docs(spark, texts, odd=False), words=1)
    got = {r.doc_id: r.component_id for r in groups.collect()}
    assert got == {n: n - n % 2 for n in range(300)}


def test_shards_are_balanced_and_places_have_no_gaps(spark):
    rng = random.Random(5)
    table = docs(spark, [words(rng, rng.randrange(0, 90)) for _ in range(800)])
    path = scratch_path(spark, "shards")
    shard_slots.write_shards(table, path, shards=4)
    rows = shard_slots.read_shards(spark, path).collect()
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert len(rows) == 804 and max(load.values()) - min(load.values()) < 600
    for shard in load:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = shard_slots.slot_sizes(table)
    first = shard_slots.new_map(sizes, 4)
    grown = shard_slots.rebalance(first, sizes, 5)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    moved = [r for r in grown.collect() if r.shard != old[r.virtual_slot]]
    assert {r.version for r in grown.collect()} == {2}
    assert 0 < len(moved) < len(old) / 2


@pytest.fixture(scope="module")
def specs():
    folder = os.environ["TOKENIZER_DIR"]
    return {n: bpe.load_spec(os.path.join(folder, n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


@pytest.mark.parametrize("name, leading_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_equals_the_library(specs, name, leading_space):
    rng = random.Random(6)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "'", "1", "é", "́", "İ", "ß", "中文", "🙂", "<|endoftext|>", "<|", "!!", ".", ",", "A", "\x1f", "\x01", "　", "\u00a0", " \u00a0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, n))) for n in (5, 40, 400) for _ in range(150)]
    texts += ["".join(rng.choice("abcdeth'") for _ in range(2000)), "a" * 5000, "!" * 999, ""]
    texts += ["a \u00a0 \u00a0 b", "a\u00a0 \u00a0b c", "\u00a0 \u00a0", "x \u00a0", "x \u00a0y", "a \n b\n c \n \n d"]
    texts += ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "The H\u0331 and T\u0308a"]  # only the small letters have a composed form
    encoder = bpe.Encoder(specs[name], leading_space)
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    got = encoder.encode(texts)
    assert [g.tolist() for g in got] == [e.ids for e in expected]
    assert encoder.decode(got) == encoder.tokenizer.decode_batch([e.ids for e in expected], skip_special_tokens=False)


@pytest.mark.parametrize("name, leading_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_odd_texts_leave_later_calls_right(specs, name, leading_space):
    rng = random.Random(9)
    parts = ["a", "<|endoftext|>", "<|startoftext|>", "\n", "\t", " ", "b", "\u00a0"]
    encoder = bpe.Encoder(specs[name], leading_space)
    calls = [["a <|endoftext|>\n b"], ["hello world"]]
    calls += [["".join(rng.choice(parts) for _ in range(12)), words(rng, 9, 10**6)] for _ in range(300)]
    for texts in calls:
        expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [g.tolist() for g in encoder.encode(texts)] == [e.ids for e in expected]


@pytest.mark.parametrize("name, leading_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_long_stretches_with_stacked_accents(specs, name, leading_space):
    rng = random.Random(10)
    marks = "\u0300\u0301\u0316\u0323\u0327\u0331\u0345\u05b0\u0f71\u1161\u09be"
    texts = ["".join(rng.choice("aeEhouTz\u1100") + "".join(rng.choices(marks, k=rng.randrange(2, 9))) for _ in range(8)) for _ in range(400)]
    encoder = bpe.Encoder(specs[name], leading_space)
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [g.tolist() for g in encoder.encode(texts)] == [e.ids for e in expected]


def test_documents_round_trip(spark, specs):
    table = docs(spark, ["Some text, with é and 中文.", "  blanks  "])
    spec = specs["byte_bpe_50k.json"]
    back = bpe.decode_documents(bpe.encode_documents(table, spec, True), spec)
    assert back.where("decoded_text != coalesce(text, '')").count() == 0 and back.count() == 6


def test_token_archive_reads_back_and_gives_single_tokens(spark, specs):
    rng = random.Random(7)
    table = docs(spark, [words(rng, rng.randrange(0, 300), 99999) for _ in range(50)])
    path = scratch_path(spark, "tokens")
    token_archive.write_archive(table, specs["byte_bpe_50k.json"], path)
    rows = token_archive.read_documents(spark, path).orderBy("start").collect()
    assert [r.id for r in rows] == [None, *range(50), 90, 91, 92]
    flat = [t for r in rows for t in r.token_ids]
    assert [r.start for r in rows] == [sum(len(x.token_ids) for x in rows[:n]) for n in range(len(rows))]
    places = spark.range(0, len(flat) + 40, 7).withColumnRenamed("id", "place")
    got = {r.place: r.token for r in token_archive.tokens_at(spark, path, places).collect()}
    assert got == {n: flat[n] for n in range(0, len(flat), 7)}


def test_languages_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "αβγδ"}
    rows = []
    for n in range(240):
        lang = rng.choice(list(alphabets))
        text = " ".join("".join(rng.choice(alphabets[lang]) for _ in range(4)) for _ in range(30))
        rows.append((n, text, lang))
    rows += [(900, None, "aa"), (901, "12 34", None), (902, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(table.where("doc_id < 160"))
    got = language_id.identify_language(table.where("doc_id >= 160"), profiles).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)
    none = language_id.identify_language(table, profiles.limit(0))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_personal_data_base_spans(spark):
    # Invented addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111, +1 (555) 010-9999. x@y"
    found = personal_data.find_personal_data(docs(spark, [text, "@" * 5000, "9" * 5000]))
    got = {r.doc_id: r for r in found.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[0].base_spans] == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert got[0].clean == "é [email], [ip] or 10.0.0.256; [card], [phone]. x@y"
    assert got[1].base_spans == [] and got[90].spans == []


def test_personal_data_of_repeated_rows(spark):
    text = "a phone +1 (555) 010-9999 and a.b@mail.example.com, twice +1 (555) 010-9998"  # invented
    table = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2, "doc_id long, text string")
    for r in personal_data.find_personal_data(table).collect():
        assert [text[s.start : s.end] for s in r.base_spans] == ["+1 (555) 010-9999", "a.b@mail.example.com", "+1 (555) 010-9998"]


def test_personal_data_of_other_forms_is_added(spark):
    # Invented addresses, numbers and keys.
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    found = [f"reach us: ({digits(3)}) 555-{digits(4)} today" for _ in range(40)]
    found += [f"so {rng.choice(['ann', 'bob.lee'])} (at) example{digits(1)}.org wrote" for _ in range(40)]
    found += [f'then token = "{"".join(rng.choice("0123456789abcdef") for _ in range(40))}" there' for _ in range(40)]
    found += ["paid with 4111.1111.1111.1111 there"] * 10
    clean = [f"It was measured as 3.{digits(7)} on 2024-01-{n % 28 + 10} 10:30 in trial {n}" for n in range(60)]
    clean += [f"see chapter-{n}-of-the-second-book and item {digits(8)}, worth 12.000.000" for n in range(60)]
    rows = personal_data.find_personal_data(docs(spark, found + clean, odd=False)).collect()
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    hits = [bool(got[n]) for n in range(len(found))]
    assert min(sum(hits[a : a + 40]) / len(hits[a : a + 40]) for a in (0, 40, 80, 120)) >= 0.9
    assert sum(bool(got[n]) for n in range(len(found), len(got))) <= 0.05 * len(clean)
    alone = personal_data.find_personal_data(docs(spark, found[:3], odd=False)).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in alone} == {n: got[n] for n in range(3)}


def test_every_operator_takes_an_empty_table(spark, specs):
    none = docs(spark, [], odd=False)
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [
        line_dedup.drop_repeated_lines(none),
        quality_rules.quality_ledger(none),
        decontaminate.contamination(none, bench),
        near_duplicates.near_duplicate_groups(none),
        personal_data.find_personal_data(none),
        bpe.encode_documents(none, specs["byte_bpe_50k.json"], True),
    ]
    path = scratch_path(spark, "shards")
    shard_slots.write_shards(none, path, shards=4)
    results.append(shard_slots.read_shards(spark, path))
    assert [r.count() for r in results] == [0] * len(results)
    assert json.loads(specs["byte_bpe_50k.json"])["decoder"]
