"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame, which
is written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm import exact_dedup, jaccard_join, mixing, pieces, quality
from nextbuy.sources.storage import cut


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents stay that the quality classifier, learned from ``labels``, accepts. Rows without an id stay."""
    scores = quality.score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group with identical texts stays, the one with the largest id. Null texts count as empty."""

    def row_key(text_digest: Column) -> Column:
        return F.concat_ws(":", text_digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))

    kept = exact_dedup.identical_texts(docs).where("kept")
    keyed = docs.withColumn("_key", row_key(F.sha2(F.coalesce("text", F.lit("")), 256)))
    found = keyed.join(kept.select(row_key(F.col("text_sha256")).alias("_key")), "_key", "left_semi")
    # Rows may share both id and text.
    same = Window.partitionBy("_key").orderBy("_key")
    return found.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by near-identical texts stays, the one with the smallest id.

    Rows without an id stay.
    """
    classes = jaccard_join.near_duplicates(docs)
    return docs.join(classes.where("class_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeat or drop out until sources meet their weights; a document taken twice has two rows."""
    return mixing.mix_documents(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the text they decode to."""
    return pieces.encode_pieces(docs, pieces.default_model_file())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("sentencepiece", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last stage's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
