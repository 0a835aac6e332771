"""Page text, embeddings, language and quality: known pages, all pairs, held-out accuracy."""

import random
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import language, near_vectors, page_text, quality
from meterline.llm.weak_labels import posteriors

# Made-up pages.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld<br>line
 goes on.</p><div class="ad">Buy!</div><p>Last.</p><div class="comments"><article>Nice</article></div></article>
<aside>More</aside><script>"</script><footer>(c)</footer>"""


def test_article_text_without_its_surroundings():
    assert page_text.main_text(PAGE) == "A & B\nFirst bold line goes on.\nLast."


def test_text_between_surge_and_dive_without_an_article_element():
    body = "<p>" + "</p><p>".join(["Long enough sentence to be the main text of this page."] * 4) + "</p>"
    page = f"<div><a href=a>One</a> <a href=b>Two</a></div><nav>x</nav><div>{body}</div><footer>f</footer>"
    assert page_text.main_text(page).count("\n") == 3


def test_main_text_beside_an_article_element_with_a_teaser():
    body = ["Long enough sentence to be the main text of this page."] * 4
    page = f"<article><h3>Read next</h3></article><div><p>{'</p><p>'.join(body)}</p></div><footer>f</footer>"
    assert page_text.main_text(page) == "\n".join(body)


@pytest.mark.parametrize("wrapper", ['div class="layout-with-sidebar"', 'main class="nav-open"', 'article class="post share-enabled"', 'div id="no-comments"'])
def test_class_names_that_only_mention_a_box(wrapper):
    # a made-up page
    body = ["Title", "Long enough sentence to be the main text of this page. " * 3, "The end."]
    inner = f"<h1>{body[0]}</h1><p>{body[1]}</p><p class='notice-period'>{body[2]}</p><div class='sidebar-left'>More</div>"
    assert page_text.main_text(f"<{wrapper}>{inner}</{wrapper.split()[0]}><div class='site-footer'>Imprint</div>") == "\n".join(map(str.strip, body))


def test_the_search_tells_text_from_links_without_article_elements():
    # made-up pages; the long text moves from one box to the next
    text = "<p>Long enough sentence to be the main text of this page, and then some more of it.</p>" * 2
    links = "<ul>" + "<li><a href=x>Another story of the day, with a long title</a></li>" * 9 + "</ul>"
    for parts in ([text, links, links], [links, text, links], [links, links, text]):
        found = page_text.main_text("".join(f"<div>{part}</div>" for part in parts))
        assert found.count("main text") == 2 and "Another" not in found


def test_short_and_linked_blocks_around_removed_boxes_stay():
    # a made-up page
    long = "<p>Long enough sentence to be the main text of this page, and then some more of it.</p>"
    ad, form, toc = '<div class="ad">Buy!</div>', "<form>Your name</form>", "<nav><a href=b>Part 2</a></nav>"
    body = f"<h2>Title</h2>{toc}{long}{ad}<h3>Part 2</h3>{form}<p><a href=c>A sentence that is a link</a>.</p>{ad}{long}{toc}<p>The end.</p>"
    for page in (f"<div><a href=a>One</a></div><nav>x</nav><div>{body}</div><footer>f</footer><div>Imprint</div>", f"<div>{body}</div>"):
        text = page_text.main_text(page).split("\n")
        assert [text[0], *text[2:4], *text[5:]] == ["Title", "Part 2", "A sentence that is a link.", "The end."]
    assert page_text.main_text(f"<body>{long}{ad}<p>The end.</p></body>").endswith("\nThe end.")


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a < b", 1), (4, "<p", 1)], "page_id long, html string, text int")
    assert {r.page_id: r.text for r in page_text.extracted(pages).collect()} == {1: "", 2: "", 3: "a < b", 4: "<p"}
    assert page_text.extracted(pages.limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:220] = x[rng.integers(0, 12, 120)] + 0.12 * rng.standard_normal((120, 16))
    x[220:230] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [1.0, None]), (304, [])]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    label = np.arange(300)
    for _ in range(300):
        label = np.array([label[row].min() for row in links])
    assert [got[i].n_links for i in range(300)] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))


def _linked(spark, x):
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    found = near_vectors.near_vectors(rows).orderBy("vec_id").toPandas()
    return found.n_links.to_numpy(), found.component_id.to_numpy()


def test_every_link_of_a_large_dense_group_counts(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal(16) + 0.3 * rng.standard_normal((9000, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (_linked(spark, x)[0] == (unit @ unit.T >= 0.9).sum(axis=1) - 1).all()


def test_passes_and_blocks_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    monkeypatch.setattr(near_vectors, "prefix_for", lambda *_: 3)
    rng = np.random.default_rng(6)
    x = np.repeat(rng.standard_normal((4, 16)), 200, axis=0) + 0.1 * rng.standard_normal((800, 16))
    n, component = _linked(spark, x)
    assert (n == 199).all() and (component == np.arange(800) // 200 * 200).all()


def _crowded_pairs():
    """3,000 pairs at a cosine of about 0.9, half of them above it, among vectors that are otherwise at about 0.8."""
    rng = np.random.default_rng(7)
    common, own, small = (rng.standard_normal((n, 256)) for n in (1, 3000, 6000))
    return 2 * common + 0.742 * np.repeat(own, 2, axis=0) + 0.67 * small


def test_pairs_in_a_crowded_direction_are_found(spark, monkeypatch):
    x = _crowded_pairs()
    n, _ = _linked(spark, x)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (n == (unit @ unit.T >= 0.9).sum(axis=1) - 1).all() and n.sum() > 3000
    monkeypatch.setattr(near_vectors, "prefix_for", lambda *_: 6)
    assert _linked(spark, x)[0].sum() >= 0.998 * n.sum()


def test_prefixes_follow_the_measured_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(8)
    spread = rng.standard_normal((20000, 16))
    prefixes = []
    for x in (spread, spread + 20):
        rows = pa.table({"v": [v.tobytes() for v in x], "id": np.arange(len(x)), "copies": np.ones(len(x), np.int64)})
        prefixes.append(near_vectors.prefix_for(spark.createDataFrame(rows), np.float64, 0.9))
    assert prefixes[0] > 3 and prefixes[1] == 0


def test_language_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = language.learned_profiles(docs.where("doc_id % 4 <> 2"))
    found = language.identified(docs.where("doc_id % 4 = 2 and lang is not null"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    odd = language.identified(spark.createDataFrame([(None,), ("12 !",)], "text string"), profiles).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_quality_agrees_with_labels(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.classified(docs.select("doc_id", "text")).join(labels, "doc_id").collect()
    clean = [r.unfit for r in found if r.quality == 1 and r.toxic == 0]
    poor = [r.unfit for r in found if r.quality == 0]
    assert sum(p < 0.5 for p in clean) >= 0.98 * len(clean)
    assert sum(p >= 0.5 for p in poor) >= 0.9 * len(poor)


def test_copies_of_a_flagged_document_teach_no_insults(spark):
    # made-up words; "zonk" plays the insult
    rng = random.Random(4)
    text = lambda: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    copied, rows = text(), []
    for i in range(300):
        words = list(copied) if i < 60 else text()
        words[rng.randrange(60)] = "zonk" if 60 <= i < 75 else "edited"
        rows.append((i, " ".join(words), int(i < 75)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    zonk = quality.Text(np.frombuffer(b"zonk", np.uint8)).bare
    learnt = np.setdiff1d(quality.known_insults(docs.drop("toxic"), docs.drop("text")), quality.known_insults())
    assert learnt.tolist() == zonk.tolist()


def expected_patterns(positive, rates, n=100_000):
    """Counts of all vote patterns, and the true share of positive cases in each."""
    counts, truth = {}, {}
    for votes in product((False, True), repeat=len(rates)):
        yes = positive * prod(hit if v else 1 - hit for v, (hit, _) in zip(votes, rates))
        no = (1 - positive) * prod(alarm if v else 1 - alarm for v, (_, alarm) in zip(votes, rates))
        counts[votes], truth[votes] = round(n * (yes + no)), yes / (yes + no)
    return counts, truth


@pytest.mark.parametrize("rates", [[(0.9, 0.02), (0.8, 0.01), (0.3, 0.3), (0.6, 0.05)], [(0.9, 0.001), (0.7, 0.001), (0.5, 0.001)]])
def test_reliabilities_follow_from_agreement(rates):
    counts, truth = expected_patterns(0.1, rates)
    belief = posteriors(counts)
    assert all(abs(belief[v] - truth[v]) < 0.02 for v in counts)


def test_a_detector_that_fires_at_random_is_not_believed():
    counts, _ = expected_patterns(0.1, [(0.9, 0.02), (0.8, 0.01), (0.3, 0.3)])
    belief = posteriors(counts)
    assert belief[False, False, True] < 0.02 and belief[False, False, False] < 0.02 and belief[True, True, False] > 0.98
    assert posteriors({}) == {}


def test_toxic_texts_whose_labels_were_not_seen(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.classified(docs.select("doc_id", "text"), labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    toxic = [r.unfit for r in found if r.toxic == 1]
    clean = [r.unfit for r in found if r.toxic == 0 and r.quality == 1]
    assert sum(p >= 0.5 for p in toxic) > 0.9 * len(toxic) and sum(p < 0.5 for p in clean) > 0.995 * len(clean)


def test_quality_of_odd_and_repeated_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, " ", "x"), (3, "word", "x"), (3, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unfit string")
    got = sorted((r.doc_id, r.unfit) for r in quality.classified(docs).collect())
    assert [p for i, p in got if i < 3] == [1.0] * 3 and got[3] == got[4]
    assert quality.classified(docs.limit(0)).count() == 0
