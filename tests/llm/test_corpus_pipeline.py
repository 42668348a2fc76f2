"""Each stage of the corpus pipeline on made-up documents."""

import hashlib
import os
import re

import numpy as np
import pytest

import corpus_pipeline
from nextbuy.llm import pieces

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"word{k}" for k in range(400)]


def prose(seed, n=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(k, t, "en", ["a", "b", None][n % 3], len(t or "")) for n, (k, t) in enumerate(zip(ids, texts))], SCHEMA)


def ids_of(found):
    return sorted((r["doc_id"] for r in found.collect()), key=lambda k: (k is None, k))


def test_stages_are_listed_in_order():
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality classifier", "exact dedup", "n-gram jaccard join", "source mixing", "sentencepiece"]


def test_poor_texts_go(spark, scratch):
    good = [prose(k) + "." for k in range(200)]
    poor = [re.sub(" ", " %%% ", prose(k, 60)) for k in range(200, 300)]
    docs = table(spark, good + poor)
    labels = [(k, int(k < 200)) for k in range(300) if k % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.drop_poor_texts(spark, docs, scratch)
    assert found.columns == docs.columns and ids_of(found) == list(range(200))


def test_one_of_each_group_of_copies_stays(spark, scratch):
    texts = ["a", "a", "b", "b", None, "", "c", "c", "d", "d", "a"]
    docs = table(spark, texts, [1, 2, 3, 3, 4, 5, None, None, None, 6, 1])
    found = corpus_pipeline.drop_copies(spark, docs, scratch)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, "c"), (2, "a"), (3, "b"), (5, ""), (6, "d")]
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), scratch).count() == 0


def test_one_of_each_group_of_near_copies_stays(spark, scratch):
    texts = [prose(1), prose(2), prose(1) + " more", "first " + prose(1), prose(3), None]
    assert ids_of(corpus_pipeline.drop_near_copies(spark, table(spark, texts), scratch)) == [0, 1, 4, 5]


def test_mix_repeats_or_drops_whole_documents(spark, scratch):
    docs = table(spark, [prose(k) for k in range(90)])
    rows = corpus_pipeline.mix_sources(spark, docs, scratch)
    counts = {}
    for r in rows.collect():
        counts.setdefault(r["source"], []).append(r["doc_id"])
    # Weights 1, 2 and 3 for three sources of equal size; names in order, null last.
    assert rows.columns == docs.columns
    for source, share in (("a", 1 / 6), ("b", 2 / 6), (None, 3 / 6)):
        assert len(counts[source]) == pytest.approx(90 * share, abs=2)


def test_pieces_of_what_is_left(spark, scratch):
    found = corpus_pipeline.to_pieces(spark, table(spark, ["hello there", None]), scratch).collect()
    assert os.path.exists(pieces.default_model_file())
    assert {r["doc_id"]: r["decoded"] for r in found} == {0: "hello there", 1: ""}


def test_whole_run_keeps_one_clean_copy(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    digests = {}
    for r in found:
        digests.setdefault(hashlib.sha256(r["decoded"].encode()).hexdigest(), set()).add(r["doc_id"])
    assert found and all(len(ids) == 1 for ids in digests.values())
