"""URL filtering by many rules, of which each URL meets only a few.

Every rule is a regular expression over ``host + path`` that needs certain literal
tokens. A rule is indexed by the one of its tokens that is rarest among the URLs,
a URL's own tokens fetch the rules indexed by them, and only those are matched.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that mark gambling, pill and adult sites even within longer words of a host, as in ``bestcasinos``.
SPAM_PARTS = ("casino", "gambling", "jackpot", "porn", "viagra")
#: Words of such sites and of advertising, which other words may hold by chance (``spills``, ``roads``).
SPAM_WORDS = ("adult", "ads", "adserver", "bets", "betting", "casino", "casinos", "gambling", "pills", "porn", "slots", "spam", "viagra", "xxx")
#: Words that say so of a host only; in a path they are common on other sites too (``/track/`` of an album).
SPAM_HOST_WORDS = ("bet", "track", "tracker", "tracking")
#: Letters of a host that are looked up together.
GRAM = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def prefix_rule(rule: str, verdict: str) -> tuple[str, str, str, list[str], int]:
    """A rule like ``example.org/en/``: the host with all its subdomains and every path that starts as the rule's."""
    host, slash, path = rule.partition("/")
    # The path's last token may go on in the URL, unless a slash ends it.
    whole = path.rpartition("/")[0].split("/") if path else []
    tokens = [t for t in [*host.split("."), *whole] if t]
    return rule, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, len(rule)


def label_rule(label: str, verdict: str) -> tuple[str | None, str, str, list[str], int]:
    """A rule without a name for hosts with a given label. Any named rule goes before it."""
    return None, verdict, rf"^([^/]*\.)?{re.escape(label)}(\.[^/]*)?(/|$)", [label], 0


def part_rule(part: str, verdict: str) -> tuple[str | None, str, str, list[str], int]:
    """A rule without a name for hosts with the given letters (GRAM at least) anywhere. Any named rule goes before it."""
    return None, verdict, rf"^[^/]*{re.escape(part)}", [part[k : k + GRAM] for k in range(len(part) - GRAM + 1)], 0


def word_rule(word: str, verdict: str, in_path: bool = True) -> tuple[str | None, str, str, list[str], int]:
    """A rule without a name for hosts with a word between other signs than letters, or paths with a part of just this word."""
    path = rf"|/{word}([./]|$)" if in_path else ""
    return None, verdict, rf"(?i)^[^/]*(?<![a-z]){word}(?![a-z]){path}", [word], 0


def spam_rules() -> list[tuple]:
    """Rules that block gambling, pill, adult and advertising pages by the words of their URLs."""
    rules = [part_rule(part, "block") for part in SPAM_PARTS] + [word_rule(word, "block") for word in SPAM_WORDS]
    return rules + [word_rule(word, "block", in_path=False) for word in SPAM_HOST_WORDS]


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, ``rule`` and ``verdict``.

    ``rules`` has (rule, verdict, pattern, tokens, priority); tokens are whole host
    labels or path parts, lower-case words of letters in them, or GRAM signs of the host
    in a row, without which the pattern can't match. Of the rules that
    match, the one with the highest priority decides, then the smallest name. URLs
    that no rule matches are allowed, null and malformed ones too.
    """
    host, path = host_and_path(pages[url_col])
    read = pages.select(F.monotonically_increasing_id().alias("row"), pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    judged = cut(read, "urls")
    words = F.split(F.translate(F.concat("host", "path"), UPPER, LOWER), "[^a-z]+")
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length("host") - GRAM + 1, F.lit(1))), lambda k: F.substring("host", k, GRAM))
    tokens = F.array_distinct(F.concat(F.split(F.concat("host", "path"), "[./]"), words, grams))
    seen = judged.select("row", "host", "path", F.explode(tokens).alias("token")).where("token <> ''")

    # Written tables have known sizes: Spark copies a few rules to every task, and shuffles by token only for many.
    needed = cut(rules.withColumn("number", F.monotonically_increasing_id()).select("*", F.explode("tokens").alias("token")), "rule-tokens")
    counts = seen.join(needed.select("token"), "token", "left_semi").groupBy("token").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).alias("rarest")
    index = cut(
        needed.join(counts, "token", "left")
        .groupBy("number", "rule", "verdict", "pattern", "priority")
        .agg(rarest)
        .select("rule", "verdict", "pattern", "priority", F.col("rarest.token").alias("token")),
        "rule-index",
    )
    matches = seen.join(index, "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = matches.groupBy("row").agg(
        F.min(F.struct((-F.col("priority")).alias("order"), "rule", "verdict")).alias("best")
    )
    return judged.join(best, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple]) -> DataFrame:
    """Rules made by ``prefix_rule``, ``spam_rules`` and the like as a table."""
    return spark.createDataFrame(list(rules), "rule string, verdict string, pattern string, tokens array<string>, priority int")
