"""The corpus operators applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm import (
    exact_dedup, jaccard_join, lexical_search, main_text, mixing, nearest_vectors, personal_data, pieces, quality, rule_votes, token_store,
    url_rules,
)
from nextbuy.sources.storage import scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise ``documents``, write them as token files and describe what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_dir(spark, "token-store")
    token_store.write_store(token_store.tokenize(_table(spark, tables_dir, "documents"), tokenizer, end_id=1), path)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of ``documents`` and the text decoded from them, as digests."""
    return pieces.piece_digests(
        pieces.encode_pieces(_table(spark, tables_dir, "documents"), pieces.default_model_file())
    )


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` have the same text, and which one of each group stays."""
    return exact_dedup.identical_texts(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of ``documents`` is taken so that sources meet weights 1, 2, 3 in turn, at most 3 epochs each."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each of ``documents``, learned from ``labels``."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of each of ``documents`` by five-word shingles at a similarity of 0.8."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


URL_RULES = (
    url_rules.prefix_rule("org/", "allow"),
    url_rules.prefix_rule("example.org/es/", "block"),
    url_rules.prefix_rule("example.org/en/1", "block"),
    url_rules.prefix_rule("com/fr/", "allow"),
    url_rules.prefix_rule("com/de/", "block"),
    *url_rules.spam_rules(),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of each of ``pages`` is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other ``embeddings`` of every hundredth one."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where ``documents`` hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.span_digests(personal_data.find_personal_data(_table(spark, tables_dir, "documents")))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each of ``pages``, without menus, notices, adverts and comments."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def voted_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of ``documents`` stay when quality rules vote on each."""
    return rule_votes.judge_texts(_table(spark, tables_dir, "documents"))


def best_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
