"""Merkle manifests against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from nextbuy.llm.manifest import folded_root, membership_proofs, path_digest, row_digest

CONTENT = ["doc_id", "source", "text"]
ROWS = "doc_id bigint, source string, text string, digest int, tree string, lo int, received string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves, arity):
    """The root of a list of digests and each one's path as (left, right) pairs."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + arity] for i in range(0, len(leaves), arity)]
    root, above = plain_tree([sha(*run) for run in runs], arity)
    return root, [[("".join(run[:k]), "".join(run[k + 1 :])), *up] for run, up in zip(runs, above) for k in range(len(run))]


def expected(rows, arity):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(*row[:3])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted(groups[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1])) for s in names]
    made = [plain_tree([digest for _, digest in tree], arity) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in made], arity)
    return sorted(
        (str(doc_id), digest, subroot, root, str([tuple(step) for step in path + up]))
        for tree, (subroot, paths), up in zip(trees, made, above)
        for (doc_id, digest), path in zip(tree, paths)
    )


@pytest.fixture(scope="module")
def rows():
    """One large group, small ones, a null one and one of a single row; null ids, repeated rows, null and long texts."""
    texts = [None, "", "a\nb", "ü" * 5000]
    found = [(k, ["big", "big", "big", "b", None, "é"][k % 6], texts[k % 4], 1, "x", 2, "y") for k in range(100)]
    return [*found, found[0], found[0], (None, "big", "n", 1, None, 2, None), (200, "one", "single", 1, "x", 2, "y")]


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_a_plain_tree(spark, rows, arity):
    proofs = membership_proofs(spark.createDataFrame(rows, ROWS), CONTENT, arity=arity)
    found = [(str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], str([tuple(s) for s in r["path"]])) for r in proofs.collect()]
    assert sorted(found) == expected(rows, arity)


def test_only_unaltered_rows_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, ROWS)
    received = docs.withColumn("received", row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit(""))))
    proofs = membership_proofs(received, CONTENT, keep=["received"]).select(
        "doc_id", "root", path_digest("path").alias("proof"), "path", folded_root("received", "path").alias("folded")
    ).collect()
    texts = {row[0]: row[2] for row in rows}
    assert len(proofs) == len(rows)
    for r in proofs:
        assert (r["folded"] == r["root"]) == ("\n" not in (texts[r["doc_id"]] or ""))
        assert r["proof"] == sha(*[side for step in r["path"] for side in step])


def test_single_row_and_empty_table(spark, rows):
    one = membership_proofs(spark.createDataFrame(rows[:1], ROWS), CONTENT).first()
    assert one["leaf"] == one["subroot"] == one["root"] == leaf(*rows[0][:3]) and one["path"] == []
    assert membership_proofs(spark.createDataFrame([], ROWS), CONTENT).count() == 0
