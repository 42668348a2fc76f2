"""Ranked search against scores computed one document and one term at a time."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from nextbuy.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, id string, terms int, score string, rank int, query int"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [term.translate(LETTERS) for term in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in counts]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), size in zip(counts, sizes):
            m = 25 + 75 * size * n // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(150)] + ["Ünï", "ünï", "É", "don't", "a_b", "中文", "x\x7fy"]
    common = rng.zipf(1.3, 40_000) % len(words)
    return [" ".join(words[i] for i in part) for part in np.split(common, np.sort(rng.integers(0, 40_000, 400)))]


@pytest.mark.parametrize("query_bytes", [1 << 20, 2000])
def test_results_match_plain_scores(spark, texts, query_bytes):
    docs = [*enumerate(texts), (900, None), (901, ""), (902, "..."), (903, texts[5]), (903, texts[5]), (None, texts[6]), (904, "W1 " * 5000)]
    items = [(k, texts[7 * k]) for k in range(20)] + [(50, "w1 W1 w1 ünï"), (51, None), (52, "none of these"), (53, texts[8]), (54, " ".join(f"w{k}" for k in range(150)))]
    rows = spark.createDataFrame([(*d, "x", 1, "y", 2, 3) for d in docs], DOCS).repartition(5)
    found = best_documents(rows, spark.createDataFrame(items, "item_id int, text string"), query_bytes=query_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [(1, 1, 1)]
