"""Mixing to target weights, and the pipeline from end to end."""

import os
from collections import defaultdict

import corpus_pipeline
from corpus_rows import WORD, documents, tally, texts

from keyfold.llm import mixing


def test_targets_reshare_what_is_above_the_limit():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 500 / 3, 250 / 3]
    assert mixing.targets([0, 0], [5, 2], 0, 2) == [0, 0]


def test_mix_meets_its_targets(spark):
    got = mixing.mix_summary(documents(spark), block=64).collect()
    assert tally((r.doc_id, r.size) for r in got) == tally((i, len(WORD.findall(t or ""))) for i, t, _ in texts())
    groups = defaultdict(list)
    for r in got:
        groups[r.source_size, r.target].append(r)
        assert 0 <= r.taken <= 2 * r.size
    for (size, target), rows in groups.items():
        assert sum(r.size for r in rows) == size
        assert abs(sum(r.taken for r in rows) - target) <= 1
    assert tally(mixing.mix_summary(documents(spark), block=64).collect()) == tally(got)
    assert mixing.mix_summary(documents(spark, [])).count() == 0


def test_mixed_rows_hold_their_own_parts(spark):
    # Three equal rows among others; their words are dealt out, not counted three times.
    rows = [*texts(), *[(80, "same words again " * 20, "a")] * 3]
    docs = documents(spark, rows)
    summary = mixing.mix_summary(docs, block=64).collect()
    mixed = mixing.mix_sources(docs, block=64)
    assert sorted(mixed.columns) == sorted({*docs.columns, "parts"})
    got = mixed.select("doc_id", "text", "taken", "parts").collect()
    assert tally((r.doc_id, r.taken) for r in got) == tally((r.doc_id, r.taken) for r in summary if r.taken)
    for r in got:
        assert sum(p.end - p.start for p in r.parts) == r.taken
        assert all(0 <= p.start < p.end <= len(WORD.findall(r.text)) for p in r.parts)


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        columns, before = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.materialize(stage(spark, docs, folder))
            assert docs.columns == columns
        left = docs.count()
        assert 0.4 * before < left < before
        mixed = corpus_pipeline.mix(spark, docs, folder)
        assert {"taken", "parts", *columns} == set(mixed.columns) and mixed.filter("taken <= 0").count() == 0
