"""Learned scores: held-out accuracy on made-up rows, and defined results without any."""

import math
import os
import random
import time

import pytest
from corpus_rows import documents
from pyspark.sql import functions as F

from keyfold.llm import page_text, toxicity, url_filter


def test_toxicity_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scores = toxicity.score_toxicity(docs, toxicity.training_labels(labels))
    held = scores.join(labels.filter(toxicity.held_out()), scores["_id"] == labels["doc_id"]).select("score", "toxic").collect()
    bad, good = [r.score for r in held if r.toxic == 1], [r.score for r in held if r.toxic == 0]
    area = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert area > 0.9


def test_toxicity_is_caught_in_every_language(spark):
    # Made-up languages: toxic words consist of the syllables that clean words have too.
    rng, rows, labels, languages = random.Random(2), [], [], ["ung ver ich keit", "eau ment ré oi", "ción ñe mente ado", "th er ing on"]
    for at, syllables in enumerate(languages):
        words = ["".join(rng.choices(syllables.split(), k=4)) for _ in range(150)]
        insults, clean = words[:6], [w for w in words[6:] if w not in words[:6]]
        for i in range(400):
            text = rng.choices(clean, k=60)
            if i % 5 == 0:
                text[rng.randrange(60)] = rng.choice(insults).title() + "!"
            rows.append((at * 1000 + i, " ".join(text), "a"))
            labels.append((at * 1000 + i, int(i % 5 == 0)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents(spark, rows), toxicity.training_labels(labels))
    held = scores.join(labels.filter(toxicity.held_out()), scores["_id"] == labels["doc_id"]).collect()
    for at in range(len(languages)):
        own = [r for r in held if r.doc_id // 1000 == at]
        caught = [r.score >= 0.5 for r in own if r.toxic == 1]
        assert sum(caught) >= 0.8 * len(caught) > 0
        assert sum(r.score >= 0.5 for r in own if r.toxic == 0) <= 0.05 * len(own)


def test_toxicity_does_not_depend_on_the_next_row(spark):
    # Made-up texts: the "toxic" ones share one invented insult.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river", "stone"], k=20)) + (" grobblefink" if i % 4 == 0 else ""), "a")
            for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    pairs = [(1000 + 2 * i + k, t, "a") for i in range(10) for k, t in enumerate([["", "sun tree"][i % 2], ["grobblefink", "stone"][i // 5]])]
    docs = documents(spark, rows).unionByName(documents(spark, pairs).coalesce(1).sortWithinPartitions("doc_id"))
    scores = {r._id: r.score for r in toxicity.score_toxicity(docs, labels).collect() if r._id >= 1000}
    for first in (1000, 1002):
        assert len({scores[i] for i in range(first, 1020, 4)}) == 1


def test_toxicity_of_odd_rows(spark):
    # Made-up texts: the "toxic" ones share one invented insult.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "river", "stone", "cloud"], k=30)) + (" you grobblefink" if i % 4 == 0 else ""), "a")
            for i in range(200)] + [(900, None, "a"), (901, "", "a"), (None, "sun tree", "a")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5000, 1), (900, None)],
                                   "doc_id long, toxic int")
    docs = documents(spark, rows)
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    clean = {i for i, _, _ in rows if i is None or i >= 200 or i % 4}
    assert clean <= ids and len(ids - clean) <= 5  # of 50 with the insult
    scores = toxicity.score_toxicity(docs, labels.limit(0)).select("score").collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.score_toxicity(documents(spark, []), labels).count() == 0


def test_url_rules(spark):
    urls = ["https://A.Example.com/en/x?q", "http://www.example.com/en/", "http://x.net/es/1", "http://x.net/de/1",
            "ftp://notexample.com", "http://example.com", "http://example.com/en", "nothing", "", None, "://h#f", "http://x.net/es/1"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, "com/", None, None, None, None, "net/es/"]
    assert [got[i].verdict for i in (0, 1, 2, 6, 11)] == ["block", "allow", "block", "allow", "block"]
    assert (got[0].host, got[0].path) == ("a.example.com", "/en/x")
    assert (got[10].host, got[10].path) == ("h", "") and (got[7].host, got[9].path) == ("", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_evidence_equals_counting_character_by_character():
    good, bad = ["http://a.org/news/1", "http://a.org/news/22", ""], ["http://b.biz/win", "http://b.biz/win/win/é"]
    models = tuple(url_filter._learn(urls) for urls in (good, bad))

    def read(url):
        return "\x02" + "".join("0" if c in "0123456789" else c for c in url.lower()) + "\x03"

    def chance(urls, before, character):
        value = 1 / 128
        for order in range(min(len(before), 5) + 1):
            context = before[len(before) - order:]
            after = [t[i] for t in map(read, urls) for i in range(max(order, 1), len(t)) if t[i - order:i] == context]
            if after:
                value = (after.count(character) + len(set(after)) * value) / (len(after) + len(set(after)))
        return value

    asked = ["http://a.biz/news/7", "", "é", "HTTP://B.biz/win/news"]
    want = []
    for text in map(read, asked):
        steps = [math.log(chance(good, text[:i], text[i]) / chance(bad, text[:i], text[i])) for i in range(1, len(text))]
        want.append(sum(steps) / len(steps))
    assert url_filter._evidence(models, asked).tolist() == pytest.approx(want)


def test_urls_without_a_rule_follow_the_characters(spark):
    # Made-up hosts: allowed ones speak of books, blocked ones of prizes.
    rules = (("good.com", "/", "allow"), ("bad.com", "/", "block"))
    rng, rows = random.Random(8), []
    for i in range(1200):
        kind, words = [("good", ["book", "library", "reader"]), ("bad", ["prize", "winner", "jackpot"])][i % 2]
        host = "other.org" if i % 3 == 0 else f"{kind}.com"
        rows.append((i, f"http://{host}/{'-'.join(rng.choices(words, k=3))}/{rng.randrange(1000)}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.judge_urls(pages, rules=rules).collect()
    assert all((r.evidence is None) == (r.rule is not None) for r in got)
    assert sum(r.verdict == ("allow", "block")[r.page_id % 2] for r in got) > 0.98 * len(got)


def test_page_text(spark):
    story = "The bridge &amp; the old\n mill were closed on <b>Mon</b>day after the river rose above its banks again."
    page = ("<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a> "
            "<a href='/b'>More</a></nav><article><h1>Flood news today</h1><p>" + story + "</p><p>" + story
            + "</p></article><footer>Imprint</footer></body></html>")
    rows = [(i, page) for i in range(20)] + [(20, None), (21, ""), (22, "<p></p>")]
    pages = spark.createDataFrame([(i, p, "clash") for i, p in rows], "page_id long, html string, text string")
    got = {r.page_id: r for r in page_text.extract_main_text(pages).collect()}
    plain = "The bridge & the old mill were closed on Monday after the river rose above its banks again."
    assert got[0].text == f"Flood news today {plain} {plain}" and got[0].n_chars == len(got[0].text)
    assert [(got[i].text, got[i].n_chars) for i in (20, 21, 22)] == [("", 0)] * 3
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_left_out_parts_end_without_their_end_tags():
    for page in ('<div><p class="ad">Buy now<p>First paragraph</p></div>',
                 '<ul><li class="ad">Buy <b>now</b><li>First paragraph</ul>',
                 '<div><div class="ad"><p>Buy now</div></div><p>First paragraph',
                 '<section><span class="ad">Buy now</section><p>First paragraph</p>',
                 '<ul><li class="ad"><p>Buy<ul><li>now</ul>today<li>First paragraph</ul>'):
        assert page_text.main_text(page, {}) == "First paragraph"


def test_article_is_whole_where_paragraphs_stand_outside_too():
    paragraphs = [f"<p>{' '.join([f'word{i}'] * 30)}</p>" for i in range(9)]
    page = "<body><article>" + "".join(paragraphs) + "</article><p>" + "outside " * 200 + "</p></body>"
    costs = page_text.learn_costs(iter([page] * 5))
    assert page_text.main_text(page, costs).split() == [f"word{i}" for i in range(9) for _ in range(30)]


def test_only_whole_names_mark_parts_as_left_out():
    for name in ("no-sidebar", "has-sidebar", "content with-nav", "entry social-science", "search-result"):
        assert page_text.main_text(f'<div class="{name}"><p>First paragraph</p></div>', {}) == "First paragraph"
    for name in ("sidebar", "wide Site-Footer", "comments-list", "ad", "main-nav"):
        assert page_text.main_text(f'<div class="{name}">Other text here</div><p>First paragraph</p>', {}) == "First paragraph"


def test_broken_tags_take_little_time():
    began = time.monotonic()
    for part in ("<a ", '<a ">"', "<i></div>", '<a href="x>', "<!-- ", "<script>", "<p><b>"):
        page_text.main_text(part * (200_000 // len(part)), {})
    assert page_text.main_text('<p title="a > b">First</p><p title="open>Second</p>', {}) == "First Second"
    assert time.monotonic() - began < 10


def test_url_models_count_every_judged_url(spark):
    # Made-up addresses of equal length, 60,000 of each verdict.
    url = F.format_string("http://x.%s/%06d", F.when(F.col("id") % 2 == 0, "com").otherwise("net"), "id")
    judged = spark.range(120_000).select(url.alias("url"), F.when(F.col("id") % 2 == 0, "allow").otherwise("block").alias("verdict"))
    models, _ = url_filter.train(judged, "url")
    learned = dict(judged.filter(F.xxhash64(F.lit("pick"), "url") % 4 != 0).groupBy("verdict").count().collect())
    # Any character may follow the empty context: 19 of each address and its end.
    assert [m.total.max() for m in models] == [20 * learned["allow"], 20 * learned["block"]]
