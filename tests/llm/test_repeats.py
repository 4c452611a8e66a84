"""Repeated lines, passages and near-duplicates against brute force."""

import random
from collections import defaultdict

import pytest
from corpus_rows import SPACES, WORD, documents, rank, tally, texts
from pyspark.sql import functions as F

from keyfold.llm import line_dedup, near_duplicates, repeated_passages


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def test_lines_stay_in_the_first_document_only(spark):
    holders = defaultdict(set)
    for i, text, _ in texts():
        for line in (text or "").split("\n"):
            holders[_key(line)].add(rank(i))
    want = []
    for i, text, _ in texts():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or min(holders[_key(x)]) == rank(i)]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.dedup_lines(documents(spark)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert tally((r[0], r[1] or "", r[2], r[3]) for r in got) == tally(want)


def test_repeated_line_after_leading_blank_lines(spark):
    rows = [(1, "repeated line", "a"), (2, "\n \n\nrepeated line\nits own line\n\n", "a")]
    got = line_dedup.dedup_lines(documents(spark, rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert tally(tuple(r) for r in got) == [(1, "repeated line", 1, 0), (2, "\n \n\nits own line\n\n", 7, 1)]


def test_stored_line_runs_are_never_shuffled(spark):
    seen = line_dedup.LineRuns()
    for batch in range(3):
        seen.add(spark.range(5000).selectExpr(f"id * {batch + 2} as _line", f"{batch} as _id").withColumn("_check", F.hash("_line")))
    assert [run is not None for run in seen.levels] == [True, True]
    lines = spark.range(20_000).selectExpr("id as _line", "hash(id) as _check")
    found = seen.find(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    want = {n * step: step - 2 for step in (4, 3, 2) for n in range(5000)}
    assert {r._line: r._owner for r in found.collect()} == {n: want.get(n) for n in range(20_000)}
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2


def test_very_common_lines_are_found_too(spark):
    # One line in every document, and one that starts in the second.
    rows = [(i, "\n".join(["a line that all have", *["one that most have"] * (i > 0), f"its own line {i}"]), "a") for i in range(50)]
    got = line_dedup.dedup_lines(documents(spark, rows)).select("doc_id", "text").collect()
    assert {r.doc_id: r.text.count("\n") for r in got} == {i: 1 if i < 2 else 0 for i in range(50)}


@pytest.mark.parametrize("size", [50, 60, 13, 3])  # three, three, one and one level
def test_passages_stay_in_the_first_document_only(spark, size):
    first = {}
    split = [(i, WORD.findall(t or "")) for i, t, _ in texts()]
    for i, words in split:
        for at in range(len(words) - size + 1):
            run = tuple(words[at:at + size])
            first[run] = min(first.get(run, rank(i)), rank(i))
    want = []
    for i, words in split:
        cut = {at + k for at in range(len(words) - size + 1)
               if first[tuple(words[at:at + size])] < rank(i) for k in range(size)}
        want.append((i, len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)))
    got = repeated_passages.remove_repeated_passages(documents(spark), size=size).select("doc_id", "n_words", "n_removed", "kept")
    assert tally(tuple(r) for r in got.collect()) == tally(want)
    assert sum(w[2] for w in want) > 400


def test_near_duplicates_share_a_class(spark):
    # With missing and repeated ids, and one that names both a copy and a text of its own.
    rows = [*texts(), (None, texts()[4][1], "a"), (None, texts()[4][1] + " more", "b"), (3, "a text of its own under a used id", "a")]
    sets = []
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))})
    near = [[k for k, b in enumerate(sets) if k != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(rows)))
    for _ in root:
        root = [min([root[i], *[root[k] for k in near[i]]]) for i in range(len(rows))]
    ids = defaultdict(list)
    for i, r in enumerate(root):
        ids[r].append(rows[i][0])
    least = {r: min((i for i in own if i is not None), default=None) for r, own in ids.items()}
    got = near_duplicates.group_near_duplicates(documents(spark, rows)).collect()
    assert tally(tuple(r) for r in got) == tally((rows[i][0], least[root[i]], len(near[i])) for i in range(len(rows)))
    assert sum(len(n) for n in near) > 50
    # One document of each group stays, with all its equal rows.
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    left = defaultdict(set)
    for i, text in kept:
        left[root[next(k for k, r in enumerate(rows) if r[:2] == (i, text))]].add((i, text))
    assert {r: {i for i, _ in own} for r, own in left.items()} == {r: {i} for r, i in least.items()}
    assert all(len(own) == 1 for own in left.values())


def test_links_are_counted_in_any_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    words = [f"v{i}" for i in range(100)]
    rows = [(i, " ".join([*words, *[f"own{i}-{k}" for k in range(i % 30)]]), "a") for i in range(60)]
    got = near_duplicates.group_near_duplicates(documents(spark, rows)).select("doc_id", "n_links").collect()
    shared = 96
    want = [(i, sum(j != i and shared >= 0.8 * (shared + i % 30 + j % 30) for j in range(60))) for i in range(60)]
    # Rows i and i + 30 differ in their own words only.
    assert sorted(tuple(r) for r in got) == want


def test_buckets_that_no_token_splits_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 32)
    monkeypatch.setattr(near_duplicates, "LEADERS", 8)
    monkeypatch.setattr(near_duplicates, "LAST_DEPTH", near_duplicates.FIRST_DEPTH)
    # Pairs of near copies; all texts share half of their words.
    rng, rows, half = random.Random(6), [], [f"v{i}" for i in range(150)]
    for i in range(150):
        own = [f"w{i}-{k}" for k in range(110)]
        rows += [(2 * i, " ".join(half + own), "a"), (2 * i + 1, " ".join(half + own + ["end"]), "a")]
    rng.shuffle(rows)
    got = near_duplicates.group_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == [(i, i - i % 2) for i in range(300)]


def test_large_bucket_of_near_copies_is_one_class(spark):
    base = [f"v{i}" for i in range(300)]
    rows = [(i, " ".join([*base[:i % 290], f"odd{i}", *base[i % 290 + 1:]]), "a") for i in range(1300)]
    got = near_duplicates.group_near_duplicates(documents(spark, rows)).collect()
    assert len(got) == 1300 and {r.class_id for r in got} == {0}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert line_dedup.dedup_lines(none).count() == 0
    assert line_dedup.shorten_documents(none).columns == none.columns
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).columns == none.columns
