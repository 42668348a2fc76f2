"""The main text of web pages, by boosted trees over the elements of each page.

The trees learn from generated pages, whose main text is known: articles, with and
without telling names, among menus, notices, side columns, comments and forms. Only the
tags, names and amounts of text matter, so the words are invented, and a page's text
never depends on what other pages there are. The trees rate every element of a page, and
decoding picks the most likely consistent choice for the whole page: content is one kind
of region, and what is cut out of a region stays out with all that it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.html_tree import LOOSE, PageTree
from nextbuy.llm.segments import small_batches
from nextbuy.sources.storage import scratch_dir

#: Generated pages that the trees learn from.
TRAINING_PAGES = 900
#: How sites name their regions. An empty name stands for a plain div or section.
NAMES = {
    "content": ("article", "main", 'div class="content"', 'div id="post"', 'td class="story"', 'div class="entry-text"', "", "", ""),
    "header": ("header", 'div class="site-header"', 'div id="masthead"', 'div class="banner"', ""),
    "menu": ("nav", 'ul class="menu"', 'div class="navigation"', 'div id="links"', ""),
    "notice": ('div class="cookie-notice"', 'div class="newsletter"', 'div id="popup"', 'div class="consent"'),
    "advert": ('div class="ad"', 'div class="promo"', 'div class="sponsored"', 'aside class="advertisement"'),
    "side": ("aside", 'div class="sidebar"', 'div class="related"', 'div class="widget"', 'div class="share"'),
    "comment": ('section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="replies"', 'div class="discussion"'),
    "footer": ("footer", 'div class="footer"', 'div id="legal"', 'div class="bottom"', ""),
}


def _wrap(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag.split()[0]}>"


def _generated_page(rng: np.random.Generator) -> tuple[str, int]:
    """A page and the place of its content among the regions of its body; -1 for text without any region."""

    def words(least: int, most: int) -> str:
        count = int(np.exp(rng.uniform(np.log(least), np.log(most + 1))))
        return " ".join("x" * size for size in rng.integers(1, 11, max(count, 1)))

    def region(kind: str, inner: str) -> str:
        return _wrap(rng.choice(NAMES[kind]) or rng.choice(["div", "section"]), inner)

    links = lambda n: "".join(_wrap("li", f'<a href="/">{words(1, 4)}</a>') for _ in range(n))
    paragraphs = lambda n, most: [_wrap("p", words(1, most)) for _ in range(n)]
    main = paragraphs(int(rng.integers(1, 4) if rng.random() < 0.3 else rng.integers(2, 25)), 150)
    if rng.random() < 0.15:
        text = "<br>".join(words(1, 80) for _ in range(rng.integers(1, 8)))
        if rng.random() < 0.5:
            text = f"{_wrap('nav', links(4))}{text}{_wrap('footer', words(3, 15))}"
        return (f"<html><body>{text}</body></html>" if rng.random() < 0.5 else text), -1
    if rng.random() < 0.2:  # text with line breaks in place of paragraphs
        main = ["<br>".join(words(1, 60) for _ in main)]
    for kind in ("notice", "advert", "side", "comment"):
        if rng.random() < 0.12:
            main.insert(int(rng.integers(len(main) + 1)), region(kind, "".join(paragraphs(int(rng.integers(1, 4)), 25))))
    if rng.random() < 0.2:
        main.insert(len(main) // 2, _wrap("ul", "".join(_wrap("li", words(1, 20)) for _ in range(rng.integers(2, 6)))))
    title = _wrap("h1", words(2, 14))
    content = (_wrap("header", title) if rng.random() < 0.2 else title if rng.random() < 0.8 else "") + "".join(main)
    # Most pages have some of each region around the content; advertisements and notices also as bare text.
    short = lambda most: words(3, most) if rng.random() < 0.5 else "".join(paragraphs(int(rng.integers(1, 3)), most))
    before = [region("header", short(8)), region("menu", links(int(rng.integers(3, 12)))), region("notice", short(25)), region("advert", short(25))]
    after = [
        region("advert", short(25)), region("side", short(20) + _wrap("ul", links(int(rng.integers(0, 8))))),
        region("comment", "".join(paragraphs(int(rng.integers(1, 9)), 60))), region("footer", short(25)),
    ]
    before, after = ([part for part in parts if rng.random() < 0.6] for parts in (before, after))
    body = [*before, region("content", content), *after]
    return f"<html><head><title>{words(2, 9)}</title></head><body>{''.join(body)}</body></html>", len(before)


def _examples(pages: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Features of the elements of generated pages, and which of them are content."""
    rng, features, labels = np.random.default_rng(seed), [], []
    for _ in range(pages):
        html, place = _generated_page(rng)
        tree = PageTree(html)
        regions = [e for e in tree.elements if e.parent and e.parent.tag == "body"]
        wanted: dict = {None: False}
        for e in tree.elements:
            # Regions within the content with names of their own are cut out of it, but for its header.
            inside = wanted[e.parent] and not e.groups - {0, 2}
            wanted[e] = e.tag == LOOSE if place < 0 else e in regions[place : place + 1] or inside
        features.append(tree.features())
        labels.append(np.array([wanted[e] for e in tree.elements]))
    return np.concatenate(features), np.concatenate(labels)


class Trees:
    """Boosted trees as arrays, read from a saved model, that rate many rows at once."""

    def __init__(self, nodes: list, weights: list[float]):
        self.weights, self.trees = weights, []
        for tree in range(len(weights)):
            own = sorted((n for n in nodes if n["tree"] == tree), key=lambda n: n["id"])
            column = lambda name, kind, own=own: np.array([n[name] for n in own], kind)
            self.trees.append((column("feature", int), column("threshold", float), column("left", int), column("right", int), column("prediction", float)))

    def margin(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for weight, (feature, threshold, left, right, prediction) in zip(self.weights, self.trees):
            at = np.zeros(len(x), int)
            while (left[at] >= 0).any():
                down = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
                at = np.where(left[at] >= 0, down, at)
            out += weight * prediction[at]
        return 2 * out


_FITTED: dict[int, Trees] = {}


def fit_trees(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted on so many generated pages. They are always the same and kept for later calls."""
    if pages not in _FITTED:
        _FITTED[pages] = _fit(spark, *_examples(pages))
    return _FITTED[pages]


def _fit(spark: SparkSession, x: np.ndarray, y: np.ndarray) -> Trees:
    rows = spark.createDataFrame(list(zip(x.tolist(), y.astype(float).tolist())), "x array<double>, label double")
    model = GBTClassifier(featuresCol="features", maxIter=25, maxDepth=5, stepSize=0.3, seed=42).fit(
        rows.repartition(2).select(array_to_vector("x").alias("features"), "label")
    )
    path = scratch_dir(spark, "trees")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*").select(
        "tree", "id", "prediction", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"),
    )
    return Trees(nodes.collect(), list(model.treeWeights))


def decode(tree: PageTree, margin: np.ndarray) -> np.ndarray:
    """The most likely choice of content elements in which every path is outside, then content, then cut out."""
    yes, no = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
    number = {e: k for k, e in enumerate(tree.elements)}
    best = np.stack([no, yes, no], axis=1)
    for k in range(len(tree.elements) - 1, 0, -1):
        outside, content, out = best[k]
        best[number[tree.elements[k].parent]] += max(outside, content), max(content, out), out
    state = np.zeros(len(tree.elements), int)
    for k, e in enumerate(tree.elements):
        above = state[number[e.parent]] if e.parent else 0
        # A page is never content as a whole; text directly in it has an element of its own.
        state[k] = above if k == 0 or above == 2 or best[k][above] >= best[k][above + 1] else above + 1
    return state == 1


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per row of ``pages``: its id, the columns ``keep``, ``text`` and ``n_chars`` in code points.

    A null or empty page has an empty text, as has one without any content.
    Character references are decoded. Repeated rows have the same text, which doesn't depend on the other rows.
    """
    trees = fit_trees(pages.sparkSession)
    id_type = pages.schema[id_col].dataType.simpleString()
    kept = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    kinds = "".join(f", kept_{k} {pages.schema[c].dataType.simpleString()}" for k, c in enumerate(keep))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "html"):
                found = [PageTree(page or "") for page in batch.column("html").to_pylist()]
                sizes = np.cumsum([len(tree.elements) for tree in found])
                margins = np.split(trees.margin(np.concatenate([tree.features() for tree in found])), sizes[:-1])
                chosen = [decode(tree, margin) for tree, margin in zip(found, margins)]
                texts = pa.array([tree.text(yes) for tree, yes in zip(found, chosen)], pa.string())
                yield batch.drop_columns(["html"]).append_column("text", texts)

    read = pages.select(F.col(id_col).alias("id"), *kept, F.col(html_col).alias("html"))
    return read.mapInArrow(run, f"id {id_type}{kinds}, text string").select(
        F.col("id").alias(id_col), *[F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)], "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )
