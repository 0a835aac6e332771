"""Operators on documents against brute-force versions, over small rows built here.

All texts are made up: random words, with copies, edits, shared passages and odd rows.
"""

import random
import re
import time
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import decontamination, mixing, near_duplicates, passages, personal_data, sharding
from meterline.llm import graph
from meterline.llm.graph import components

ODD = [None, "", "  \n", "One", "one ONE", "é ü\tß", "a b c d e", "a b c d e"]


def corpus(n=90, seed=3):
    """Random texts, near copies of some, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(3, 7)))
    passage = [word() for _ in range(70)]
    texts = []
    for i in range(n):
        words = [word() for _ in range(rng.choice([12, 60, 140, 400]))]
        if i % 3 == 1:
            words = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = word()
        if i % 4 == 2:
            words[5:5] = passage
        texts.append(" ".join(words))
    return list(enumerate(ODD + texts + texts[:4]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 4}" if i % 5 else None, "clash") for i, text in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def grouped(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def shingle_sets(rows):
    out = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        out[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def linked(sets):
    return [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]


def test_near_duplicates_equal_all_pairs(docs):
    sets = shingle_sets(corpus())
    want = grouped(sets, linked(sets))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_large_groups_of_near_copies_are_intersected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(1)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(40):
        words = list(base)
        for k in rng.sample(range(120), rng.randrange(9)):
            words[k] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    sets = shingle_sets(rows)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == grouped(sets, linked(sets))


def test_very_many_edges_have_a_fingerprint(spark):
    edges = spark.range(3_000_000).selectExpr("id as a", "id + 1 as b")
    assert graph._fingerprint(edges)[0] == 3_000_000


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in components(chain).collect()} == {0}
    assert components(chain.limit(0)).count() == 0


def test_repeated_passages_equal_a_word_by_word_search(docs):
    first, want = {}, {}
    for i, text in corpus():
        words = (text or "").encode().split()
        kept = [True] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                kept[k : k + 50] = [False] * 50
        want[i] = (len(words), kept.count(False), b" ".join(w for w, k in zip(words, kept) if k).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.without_repeats(docs).collect()}
    assert got == want and any(removed for _, removed, _ in want.values())


@pytest.mark.parametrize("round_bytes", [10**9, 300])
def test_benchmark_hits_equal_a_plain_search(spark, docs, monkeypatch, round_bytes):
    monkeypatch.setattr(decontamination, "ROUND_BYTES", round_bytes)
    texts = dict(corpus())
    items = [(k, " ".join((texts[20 + k] or "").split()[3:30])) for k in range(6)] + [(7, "ONE"), (8, None), (9, "d, e")]
    patterns = defaultdict(set)
    for item, text in items:
        words = decontamination.words(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            patterns[tuple(words[k : k + size])].add(str(item))
    for row in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, named = decontamination.words(texts[row.doc_id]), set(), set()
        for pattern, owners in patterns.items():
            for k in range(len(words) - len(pattern) + 1):
                if tuple(words[k : k + len(pattern)]) == pattern:
                    hit.update(range(k, k + len(pattern)))
                    named |= owners
        assert {k for span in row.hits for k in range(span.start, span.end)} == hit
        assert (row["items"], row.n_words) == (sorted(named), len(words))


def test_mix_meets_targets_with_whole_documents(docs):
    rows = mixing.mixed(mixing.sized(docs)).collect()
    assert len(rows) == len(corpus())
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    for group in by_source.values():
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= max(r.size for r in group)
        assert group[0].target <= 3 * sum(r.size for r in group) + 1e-6
        assert max(r.copies for r in group) - min(r.copies for r in group) <= 1
    assert mixing.mixed(mixing.sized(docs.limit(0))).count() == 0


def test_no_document_is_taken_too_often(spark):
    rows = [(i, "a b c" if i % 3 else " ", "small" if i < 60 else "large") for i in range(1200)]
    taken = mixing.mixed(mixing.sized(spark.createDataFrame(rows, "doc_id long, text string, source string")), weights=(1, 50)).collect()
    assert max(r.copies for r in taken) == 3


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sources, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0.0})


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = sharding.sharded(sharding.measured(docs), 4).collect()
    assert len(rows) == len(corpus())
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in group) for group in shards.values()]
    assert len(shards) == 4 and max(sizes) < 1.1 * min(sizes)
    assert all(sorted(r.slot for r in group) == list(range(len(group))) for group in shards.values())
    assert sharding.sharded(sharding.measured(docs.limit(0)), 4).count() == 0


def test_personal_data_equals_plain_patterns(spark):
    # made-up addresses and numbers
    texts = [None, "", "a.b@c.d%e@f.gh 1.2.3.4.5.6.7.8 256.1.1.1", "é😀\x01x@y.zz 4111 1111 1111 1111 9", "+1 (017) 555-7713. +12 +49 (0)30 123 456-", "7" * 5000, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"']
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda v: True, "ip": lambda v: all(int(x) < 256 for x in v.split(".")), "phone": lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, texts[r.doc_id] or "") if valid[k](m[0])]
        assert [tuple(s) for s in r.base if s.kind != "card"] == want
        assert set(r.base) <= set(r.spans)
        assert [s.kind for s in r.base if s.kind == "card"] == []  # the trailing 9 breaks the check digit


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return 16 <= len(digits) <= 19 and sum(digits[::2]) % 10 == sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) * 9 % 10


def test_card_numbers_equal_a_plain_search(spark):
    # made-up numbers, valid and not
    rng = random.Random(6)
    texts = ["4111 1111 1111 1111", "pay 5500-0000-0000-0004, é 340000000000009", "4111 1111 1111 1112"]
    for _ in range(200):
        digits = "".join(rng.choices("0123456789", k=rng.randrange(12, 22)))
        texts.append(f"ü {digits[:4]}{rng.choice(['', ' ', '-'])}{digits[4:]} {rng.choice('x7')}")
    want = [[m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if luhn(m[0])] for t in texts]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[(s.start, s.end) for s in r.base if s.kind == "card"] for r in sorted(found)] == want
    assert sum(map(len, want)) >= 10


def test_a_text_of_very_many_numbers_takes_seconds(spark):
    text = "1.2.3.4 at x, id 123-45-6789; " * 70_000  # made up
    begin = time.monotonic()
    (row,) = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("doc_id", F.size("base").alias("n"), F.element_at("base", -1).alias("last")).collect()
    assert (row.n, row.last.start) == (70_000, 30 * 69_999) and time.monotonic() - begin < 60
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data(none).count() == 0


def test_spans_apart_from_others(spark):
    rng = random.Random(8)
    span = lambda: (lambda a: (a, a + rng.randrange(1, 6)))(rng.randrange(60))
    rows = [([(*span(), "v", "b") for _ in range(rng.randrange(9))], [("k", *span()) for _ in range(rng.randrange(9))]) for _ in range(200)]
    df = spark.createDataFrame(rows, "s array<struct<start:int,end:int,value:string,before:string>>, b array<struct<kind:string,start:int,end:int>>")
    for r in df.withColumn("got", personal_data.apart(F.col("s"), F.col("b"))).collect():
        assert sorted(r.got) == sorted(s for s in r.s if not any(b.start < s.end and s.start < b.end for b in r.b))


def test_repeated_rows_of_a_document_leave_one(spark):
    texts = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(3)}
    rows = [(0, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [0, 1]
