"""Text measures against plain Python, and votes whose rules' accuracies are known."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextbuy.llm.rule_votes import COMMON_WORDS, estimate_accuracies, good_probability, judge_texts, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, id string, words int, kept string, n_words int"


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    pick = lambda n, words: " ".join(rng.choice(words, n))
    small, prose = ["a", "b", "c"], [*COMMON_WORDS, *(f"word{k}," for k in range(60))]
    odd = [None, "", " \n\t", "a", "😀 é\x0bx\x1cy z", "|".join("ab"), "l\n l\nl\n\nl ", "x " * 20_000]
    return odd + [pick(n, small) for n in (7, 8, 9, 30, 300)] + [pick(n, prose) for n in range(30, 130)]


def test_measures_match_plain_counts(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1, "y", 2) for k, t in enumerate(texts)] + [(None, "a b", "x", 1, "y", 2)], DOCS)
    found = {r[0]: tuple(r)[1:6] for r in text_measures(docs).collect()}
    assert found == {k: plain_measures(t) for k, t in enumerate(texts)} | {None: (2, 2, 0, 0, 0)}


def test_accuracies_are_found_without_labels(spark):
    rng = np.random.default_rng(1)
    truth = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracy, speaks = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}, {"a": 0.5, "b": 0.9, "c": 0.7, "d": 1.0}
    votes = {r: np.where(rng.random(20_000) < a, truth, -truth) * (rng.random(20_000) < speaks[r]) for r, a in accuracy.items()}
    rows = spark.createDataFrame(list(zip(*[v.tolist() for v in votes.values()], truth.tolist())), "a int, b int, c int, d int, truth int")
    found = estimate_accuracies(rows.drop("truth"))
    assert all(abs(found[r] - a) < 0.04 for r, a in accuracy.items())
    good = good_probability({r: F.col(r) for r in accuracy}, found) >= 0.5
    right = rows.select(F.avg((good == (F.col("truth") == 1)).cast("int"))).first()[0]
    assert right > max(np.mean(v == truth) for v in votes.values()) + 0.02


def test_prose_stays_and_junk_goes(spark, texts):
    rng = np.random.default_rng(2)
    marked = [" ".join(f"{w}%%%" for w in rng.choice([f"w{k}" for k in range(90)], 80)) for _ in range(15)]
    rows = [(k, t) for k, t in enumerate([*texts, *marked])]
    found = {r["doc_id"]: r for r in judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == len(rows)
    for k, text in rows:
        n_words, *_, repeated = plain_measures(text)
        assert found[k]["base_failed"] == (n_words < 20 or 100 * repeated > 30 * n_words)
        if k >= 13:  # running text or marked words; what comes before is odd in other ways
            assert found[k]["kept"] == (not found[k]["base_failed"] and k < len(texts))
    assert judge_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
