"""Personal data in texts: known formats, and what stands in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their format, as
are access keys. These seeds induce lexical patterns (one to three words before or after
them). Patterns and the identifiers they go with form a graph that is scored in turns: a
pattern is as reliable as its identifiers are, an identifier as its patterns. Patterns
that end up reliable then mark identifiers of other formats, however long.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.segments import small_batches
from nextbuy.sources.storage import cut

#: Kinds with a format of their own, and access keys, which count as found.
KINDS = ("email", "ip", "card", "phone", "key")
KNOWN_KINDS = 4
#: Words before and after an identifier that patterns are made of.
CONTEXT_WORDS = 3

# Each expression is written so that a failed start costs no rescan of a long run.
_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])(?:(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}+|AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])")
_SIGN = re.compile(r"[0-9@]")
_SIGNED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_WORD = re.compile(r"\S++")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _NAME.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in a known format, by kind and start; ends are exclusive."""
    spans = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match.group())
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            spans.append((3, *match.span()))
    return spans


def _unknown(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with a digit or an at sign, without marks at their ends, that no known span touches."""
    taken = sorted((start, end) for _, start, end in spans)
    k = 0
    for match in _SIGNED_WORD.finditer(text):
        start, end = match.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            word = match.group()
            left = len(word) - len(word.lstrip("\"'([{<=:#$%&*!|"))
            core = word[left:].rstrip("\"')]}>.,;:!?#$%&*|")
            if len(core) >= 4:
                yield start + left, start + left + len(core)


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _find_mentions(text: str | None) -> list[dict]:
    """All known and unknown identifiers of a text with a digest of their value and of the patterns around them."""
    if not text or not _SIGN.search(text):
        return []
    spans = known_spans(text)
    # A key may hold digits that look like another kind; what has a format of its own comes first.
    taken = sorted((start, end) for _, start, end in spans)
    for match in _KEY.finditer(text):
        k = bisect_left(taken, (match.end(),))
        if not k or taken[k - 1][1] <= match.start():
            spans.append((KNOWN_KINDS, *match.span()))
    found = [*spans, *((-1, *span) for span in _unknown(text, spans))]
    if not found:
        return []
    words = [match.span() for match in _WORD.finditer(text)]
    starts = [start for start, _ in words]
    mentions = []
    for kind, start, end in found:
        # The words that the identifier stands in are no part of its patterns.
        first, last = bisect_right(starts, start) - 1, bisect_left(starts, end)
        patterns = []
        for n in range(1, CONTEXT_WORDS + 1):
            if first >= n:
                patterns.append(_digest("before " + " ".join(text[a:b].lower() for a, b in words[first - n : first])))
            if last + n <= len(words):
                patterns.append(_digest("after " + " ".join(text[a:b].lower() for a, b in words[last : last + n])))
        mentions.append({"kind": kind, "start": start, "end": end, "value": _digest(text[start:end]), "patterns": patterns})
    return mentions


def _mentions(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole, "text"):
            rows = [_find_mentions(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(rows, schema.field("mentions").type)], schema=schema
            )


def reliable_patterns(mentions: DataFrame, turns: int = 3, least: float = 0.8, support: int = 5) -> DataFrame:
    """(pattern, kind) whose identifiers are reliably of that kind, by scoring the graph of patterns and values.

    ``mentions`` has (kind, value, pattern); kind -1 marks unknown formats. A pattern needs ``support``
    different seeds, and a score of ``least`` after the last turn. What a value owes to a pattern does not count for that pattern.
    """
    edges = cut(mentions.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "edges")
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    seeds = edges.where("kind >= 0").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    # Patterns with little support can't be chosen, so they need no score.
    scored = cut(
        seeds.where(F.col("seeds") >= support).join(sizes, "pattern")
        .select("pattern", "kind", "seeds", "values", (F.col("seeds") / (F.col("values") + 1)).alias("score")),
        "patterns",
    )
    unknown = edges.where("kind < 0").select("pattern", "value")
    for _ in range(turns):
        open_edges = unknown.join(scored, "pattern")
        doubt = F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))
        values = open_edges.groupBy("value", "kind").agg(F.sum(doubt).alias("doubt"))
        belief = 1 - F.exp(F.least(F.col("doubt") - doubt, F.lit(0.0)))
        gained = open_edges.join(values, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum(belief).alias("gained"))
        scored = cut(
            scored.join(gained, ["pattern", "kind"], "left").select(
                "pattern", "kind", "seeds", "values",
                ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("values") + 1)).alias("score"),
            ),
            "patterns",
        )
    best = scored.where(F.col("score") >= least).groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.select("pattern", F.col("best.kind").alias("kind"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``known`` and ``found``, arrays of (kind, start, end).

    ``known`` has what is in a known format, ``found`` access keys and what only its context gives
    away. Kinds count from 0 as in KINDS; positions are code points, ends exclusive.
    A null or empty text has neither. Repeated rows are searched each.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    id_type = docs.schema[id_col].dataType.simpleString()
    layout = f"row bigint, id {id_type}, mentions array<struct<kind:int,start:int,end:int,value:bigint,patterns:array<bigint>>>"
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], layout).schema)
    read = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    searched = cut(read.mapInArrow(lambda batches: _mentions(batches, schema), layout), "mentions")
    mentions = searched.select("row", F.inline("mentions")).withColumn("pattern", F.explode("patterns")).drop("patterns")
    patterns = reliable_patterns(mentions.select("kind", "value", "pattern"))
    new = (
        mentions.where("kind < 0").select("row", "start", "end", "pattern").join(patterns, "pattern")
        # Patterns may disagree on an identifier; the first kind counts.
        .groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found"))
    )
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"].between(0, KNOWN_KINDS - 1)), span)
    keys = F.transform(F.filter("mentions", lambda m: m["kind"] == KNOWN_KINDS), span)
    return searched.select("row", "id", known.alias("known"), keys.alias("keys")).join(new, "row", "left").select(
        F.col("id").alias(id_col), "known", F.array_sort(F.concat("keys", F.coalesce("found", F.slice("keys", 1, 0)))).alias("found")
    )


def span_digests(found: DataFrame) -> DataFrame:
    """``find_personal_data`` rows with counts per known format, a digest of known spans and all spans as text."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    text = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda m: F.concat_ws(":", F.element_at(names, m["kind"] + 1), m["start"], m["end"]))
    )
    kinds = F.col("known.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:KNOWN_KINDS])]
    return found.select(
        *[c for c in found.columns if c not in ("known", "found")], *counts,
        F.sha2(text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        text(F.array_sort(F.concat("known", "found"))).alias("spans"),
    )
