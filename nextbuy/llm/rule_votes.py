"""Quality rules that vote: weak supervision in place of a filter that every rule must pass.

Each rule votes good or poor on a text, or abstains. Nobody says which rule is
right. Expectation-maximisation estimates from the votes alone how often each rule is
right, and with that how probable it is that a text is good. Each turn reads only the counts
of distinct vote patterns, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

SPACES = "[\\x20\\x09-\\x0D]+"
WINDOW = 8
#: Frequent short words of English, German, French and Spanish. Running text in these languages is full of them.
COMMON_WORDS = (
    "the of and to in is that for with was on it as at by this "
    "der die das und ist nicht mit von ein eine zu den auf für im sich "
    "le la les et des une est que dans pour un du en au qui sur "
    "el los las y que una por con para no su del lo se como más"
).split()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _window_hashes(words: Column) -> Column:
    """A hash of every run of eight words, by hashing pairs, then pairs of pairs, then pairs of those."""

    def doubled(hashes: Column, apart: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    runs = doubled(doubled(doubled(words, 1), 2), 4)
    return F.slice(runs, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _covered_words(hashes: Column) -> Column:
    """How many words stand in windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    pairs = _let(
        placed,
        lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    new = _let(
        starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    )
    return F.aggregate(new, F.lit(0), lambda total, n: total + n)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over the whole text of each row; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words in runs of eight that occur again), and what only the rules read:
    ``n_upper``, ``n_marks`` (ASCII punctuation), ``n_distinct_words``, ``n_common_words`` and ``n_lines`` (with a word).
    """
    text = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.filter(F.split("text", SPACES), lambda word: word != "")

    def repeats(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_covered_words(hashes))

    by_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"),
            F.size(F.filter(w, lambda word: word.isin(sorted(set(COMMON_WORDS))))).alias("n_common_words"),
            _let(_window_hashes(w), repeats).alias("n_repeat_words"),
        ),
    )
    by_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = text.select(
        "id",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_upper"),
        F.regexp_count("text", F.lit("[!-/:-@\\[-`{-~]")).alias("n_marks"),
        by_words.alias("words"),
        by_lines.alias("lines"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words", "n_common_words", "n_lines"]
    flat = counted.select("id", "n_symbols", "n_upper", "n_marks", "words.*", "lines.*")
    return flat.select(F.col("id").alias(id_col), *[F.col(n).cast("bigint").alias(n) for n in names])


def _vote(poor: Column, good: Column) -> Column:
    """-1 for poor, 1 for good, 0 to abstain."""
    return F.when(poor, -1).when(good, 1).otherwise(0)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``text_measures``. A rule abstains where its measure says little."""
    word_length, marks = _share("word_chars", "n_words"), _share("n_marks", "word_chars")
    never = F.lit(False)
    return {
        "common_words": _vote(never, _share("n_common_words", "n_words") > 0.08),
        "word_length": _vote((word_length < 2.5) | (word_length > 15), never),
        "symbols": _vote(_share("n_symbols", "n_words") > 0.1, never),
        "marks": _vote(marks > 0.15, marks.between(0.005, 0.06)),
        "upper_case": _vote(_share("n_upper", "word_chars") > 0.25, never),
        "repeated_lines": _vote(_share("n_dup_lines", "n_lines") > 0.3, never),
        "repeated_runs": _vote(_share("n_repeat_words", "n_words") > 0.2, never),
        "vocabulary": _vote((_share("n_distinct_words", "n_words") < 0.2) & (F.col("n_words") < 1000), never),
    }


def good_probability(votes: Mapping[str, Column], accuracy: Mapping[str, float]) -> Column:
    """How probable it is that a text with these votes is good, if each rule's votes are right with its accuracy."""
    odds = reduce(operator.add, [votes[rule] * F.lit(math.log(a / (1 - a))) for rule, a in accuracy.items()], F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(votes: DataFrame, start: float = 0.8, turns: int = 50, tolerance: float = 1e-4) -> dict[str, float]:
    """How often the votes of each rule are right, by expectation-maximisation; ``votes`` has one column per rule.

    Good and poor texts are equally likely before any vote. Each turn weighs every vote by how probable the others
    make it, until no accuracy moves by more than ``tolerance``. Ten votes at the accuracy ``start`` are added to
    each rule's own, so that a rule without votes keeps the start. A rule that is wrong more often than right counts
    for nothing.
    """
    rules = votes.columns
    patterns = cut(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("_rows")).coalesce(1), "vote-patterns")
    accuracy = dict.fromkeys(rules, start)
    for _ in range(turns):
        good = good_probability({rule: F.col(rule) for rule in rules}, accuracy)
        right = {r: F.when(F.col(r) == 1, F.col("_good")).when(F.col(r) == -1, 1 - F.col("_good")) for r in rules}
        sums = patterns.withColumn("_good", good).agg(
            *[F.sum(F.col("_rows") * right[r]).alias(f"right {r}") for r in rules],
            *[F.sum(F.col("_rows") * F.abs(r)).alias(f"votes {r}") for r in rules],
        ).first()
        new = {r: ((sums[f"right {r}"] or 0) + 10 * start) / ((sums[f"votes {r}"] or 0) + 10) for r in rules}
        new = {r: min(max(a, 0.5), 0.999) for r, a in new.items()}
        moved = max(abs(new[r] - accuracy[r]) for r in rules)
        accuracy = new
        if moved < tolerance:
            break
    return accuracy


def judge_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Mapping[str, Column] | None = None,
    least_words: int = 20,
    most_repeated: int = 30,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: id, measures, ``base_failed``, ``good_probability`` and ``kept``.

    Texts of fewer than ``least_words`` words, or with more than ``most_repeated`` percent of their words in repeated
    runs, fail at once; so do null and empty ones. The others are kept if the votes make them good with at least the
    ``threshold``. Repeated rows are judged alike, null ids are kept, and an empty table gives no rows.
    """
    rules = rules or default_rules()
    measures = cut(text_measures(docs, id_col, text_col), "text-measures")
    accuracy = estimate_accuracies(measures.select(*[vote.alias(rule) for rule, vote in rules.items()]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measures.withColumn("base_failed", failed).withColumn("good_probability", good_probability(rules, accuracy))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("good_probability") >= threshold)).alias("kept"),
        "good_probability",
    )
