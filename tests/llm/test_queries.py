"""What the queries over a corpus folder derive from the operators, on a small corpus made up here."""

import hashlib
import zlib

import pytest

from meterline.llm import queries


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", "One  two.", f"a b {passage} c", f"{passage}\nd e", "one benchmark line of ten words that a text repeats here too"]
    texts += [f"text {i} " + " ".join(f"w{i}x{k}" for k in range(i % 7 * 30)) for i in range(80)]
    spark.createDataFrame([(i, t, "xyz"[i % 3]) for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    items = [("q1", "Benchmark line of ten words that a text repeats, here"), ("q2", None), ("q3", "nowhere to be found")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_report_what_is_left(spark, corpus):
    got = {r.doc_id: r for r in queries.repeated_passages(spark, corpus[0]).collect()}
    assert (got[4].n_words, got[4].n_removed, got[4].kept_sha256) == (62, 60, sha("d e"))
    assert (got[0].n_words, got[0].kept_sha256, got[2].kept_sha256) == (0, sha(""), sha("One two."))


def test_benchmark_passages_report_items(spark, corpus):
    hit = [r for r in queries.benchmark_passages(spark, corpus[0]).collect() if r.contaminated]
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in hit] == [(5, 12, 10, 1, sha("q1"))]


def test_the_mix_takes_whole_documents(spark, corpus):
    rows = queries.source_mix(spark, corpus[0]).collect()
    assert len(rows) == len(corpus[1]) and all(r.size == len((corpus[1][r.doc_id] or "").split()) for r in rows)
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in rows)


def test_shards_are_even_and_hold_every_document(spark, corpus):
    rows = queries.shard_plan(spark, corpus[0]).collect()
    assert all((r.size, r.text_crc32) == (16 + len(t), zlib.crc32(t)) for r in rows for t in [(corpus[1][r.doc_id] or "").encode()] if corpus[1][r.doc_id] is not None)
    assert sorted(r.doc_id for r in rows) == list(range(len(corpus[1])))


def test_digests_follow_the_order_of_lines(spark):
    lines = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, "")], "k long, at long, line string")
    assert {r.k: r.sha256 for r in queries.text_digests(lines, "k", ["at"], "line").collect()} == {1: sha("a\nb"), 2: sha("")}
