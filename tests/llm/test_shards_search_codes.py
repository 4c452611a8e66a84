"""Shards, ranked search and vector codes against plain versions of themselves."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import ITEMS, documents, rank, tally, texts

from keyfold.llm import ranked_search, sharding, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _size(text):
    return len((text or "").encode()) + 16


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [r for r in texts() if r[0] != 76]  # without the text that outweighs a shard
    docs = documents(spark, rows).withColumnRenamed("kept", "shard")
    got = sharding.assign_shards(docs, 5)
    assert sorted(got.columns) == sorted(docs.columns)
    got = got.select("doc_id", "text", "shard").collect()
    assert tally((r[0], r[1]) for r in got) == tally((i, t) for i, t, _ in rows)
    placed, loads = defaultdict(set), Counter()
    for _, text, shard in got:
        placed[text or ""].add(shard)
        loads[shard] += _size(text)
    assert all(len(s) == 1 for s in placed.values())
    # The same schedule over all groups, one by one.
    groups, plain = Counter(), [0] * 5
    for _, text, _ in rows:
        groups[text or ""] += _size(text)
    for size in sorted(groups.values(), reverse=True):
        heapq.heapreplace(plain, plain[0] + size)
    assert max(loads.values()) - min(loads.values()) <= max(plain) - min(plain) + 64
    assert sorted(loads) == list(range(5))


def test_one_group_may_outweigh_a_shard(spark):
    rows = [(i, "copy " * 50, "a") for i in range(40)] + [(i, f"text number {i}", "a") for i in range(40, 120)]
    got = sharding.number_slots(sharding.assign_shards(documents(spark, rows).drop("kept"), 4), "doc_id")
    by_shard = defaultdict(list)
    for r in got.collect():
        by_shard[r["shard"]].append((r["slot"], r["doc_id"]))
    assert sorted(len(v) for v in by_shard.values()) in ([26, 27, 27, 40], [26, 26, 28, 40])
    for slots in by_shard.values():
        assert [s for s, _ in sorted(slots)] == list(range(len(slots)))
        assert [i for _, i in sorted(slots)] == sorted(i for _, i in slots)


def test_slots_and_files_of_odd_rows(spark, tmp_path):
    docs = documents(spark)
    rows = sharding.number_slots(sharding.assign_shards(docs, 3), "doc_id").select("shard", "slot").collect()
    sizes = Counter(r[0] for r in rows)
    assert sorted((r[0], r[1]) for r in rows) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(r[0] for r in back.select("shard").collect()) == sizes
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0), 3), "doc_id").count() == 0


def _terms(text):
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def _ranking(docs, queries, top):
    held = [(i, _terms(t)) for i, t in docs]
    n, total = sum(1 for _, d in held if d), sum(sum(d.values()) for _, d in held)
    df = Counter(t for _, d in held for t in d)
    out = []
    for name, query in queries:
        scores = []
        for i, d in held:
            length = 75 + (25 * sum(d.values()) * n) // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((10 ** 9 * d[t]) // (1000 * d[t] + 12 * length)) for t, times in _terms(query).items() if d[t])
            if score:
                scores.append((-score, rank(i), i))
        out += [(name, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:top])]
    return out


@pytest.mark.parametrize("block_terms", [20_000, 30])
def test_ranking_equals_plain_scores(spark, block_terms):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(30)]
    queries = [*ITEMS, ("q1", "The same id: w1 w2"), ITEMS[0], ("q7", "w1 w1 W1 w2, w3-w4"), ("q8", "日本語 naïve über Über"),
               *[(f"r{i}", " ".join(rng.choices(common, k=12))) for i in range(12)]]
    items = spark.createDataFrame(queries, "item_id string, text string")
    got = ranked_search.rank_documents(documents(spark), items, top=7, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = _ranking([(i, t) for i, t, _ in texts()], set(queries), 7)
    assert tally(tuple(r) for r in got.collect()) == tally(want)


def test_ranking_of_nothing(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert ranked_search.rank_documents(documents(spark).limit(0), items).count() == 0
    assert ranked_search.rank_documents(documents(spark), items.filter("text is null")).count() == 0


def test_shared_sums_add_up_to_each_query():
    rng = random.Random(1)
    queries = [{rng.randrange(40): rng.randint(1, 3) for _ in range(rng.randint(1, 25))} for _ in range(60)]
    plan = ranked_search.share_sums(queries, 40)
    value = np.array([rng.randrange(1000) for _ in range(40)])
    sums = [0] * plan.leaves
    for term, leaf, factor in zip(plan.term, plan.leaf, plan.factor):
        sums[leaf] += value[term] * factor
    for a, b in plan.joins:
        sums.append(sums[a] + sums[b])
    assert [sum(sums[s] for s in parts) for parts in plan.queries] == [sum(value[t] * k for t, k in q.items()) for q in queries]
    assert plan.joins


def _vectors(seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, 16))
    rows = [(int(i), [float(x) for x in np.float32(centres[i % 9] + rng.normal(size=16) * 0.3)], int(i % 4)) for i in rng.permutation(900)]
    bad = [None, [None] + [0.0] * 15, [math.nan] * 16, [math.inf] * 16, [0.5] * 15, [0.5] * 8, [], [1e30] * 16]
    return [*rows, rows[0], rows[0], (901, [0.0] * 16, None), (None, [1.0] * 16, None), *[(1000 + i, v, 1) for i, v in enumerate(bad)]]


def _plain_codes(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 16 and all(x is not None and abs(x) < 10_000 for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0))
    x = np.floor(np.array([r[1] for r in kept]) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p in range(parts if left else 0):
            for e in set(codes[:, p].tolist()):
                books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return [(r[0], bytes(c.tolist()), int(f)) for r, c, f in zip(kept, codes, far.min(axis=2).sum(axis=1))], books


@pytest.mark.parametrize("parts, entries, rounds", [(8, 16, 6), (4, 7, 12), (2, 1, 2)])
def test_codes_equal_full_scans(spark, parts, entries, rounds):
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    got = vector_codes.encode_vectors(table, parts=parts, entries=entries, rounds=rounds)
    want, books = _plain_codes(rows, parts, entries, rounds)
    assert tally((r[0], bytes(r[1]), r[2]) for r in got.rows.collect()) == tally(want)
    assert (got.codebooks == books).all()


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.25] * 8, 1), (2, [0.75] * 8, None), (3, None, 1)], "vec_id long, embedding array<float>, _codes int")
    got = vector_codes.encode_vectors(few, keep=("_codes",))
    assert tally((r[0], r[1], bytes(r[2]), r[3]) for r in got.rows.collect()) == [(1, 1, b"\0" * 8, 0), (2, None, b"\1" * 8, 0)]
    assert vector_codes.encode_vectors(few.filter("vec_id = 3")).rows.count() == 0
