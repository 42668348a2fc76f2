"""Corpus operators on small rows against brute force, exact round trips and held-out accuracy."""

import hashlib
import html
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextbuy.llm import (
    exact_dedup, html_tree, huffman, jaccard_join, main_text, mixing, nearest_vectors, personal_data, pieces, quality, segments, token_store, url_rules,
)
from nextbuy.llm.text_bytes import TextBytes

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, row int, id string"


def sentence(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and long texts, a null id, and extra columns with names that operators use inside."""
    texts = [None, "", " ", "a", "a", "a", "Ünï çödé, don't!\n\nx  y ", sentence(1), sentence(1) + " end", sentence(2), sentence(3) * 300]
    rows = [(k, text, "en", ["s1", None, "s2"][k % 3], 0, 1, 2, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a", None, None, None, None, None, None)], DOCS)


def plain(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.mark.parametrize("trie_bytes", [exact_dedup.TRIE_BYTES, 900])
@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_identical_texts_match_grouping(docs, trie_bytes, keep):
    groups = {}
    for doc_id, text in plain(docs):
        groups.setdefault(text, []).append(doc_id)
    found = exact_dedup.identical_texts(docs, keep=keep, trie_bytes=trie_bytes).collect()
    expected = {}
    for text, ids in groups.items():
        best = (max if keep == "largest" else min)([i for i in ids if i is not None], default=None)
        for i in ids:
            expected[i] = (best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert exact_dedup.identical_texts(docs.limit(0)).count() == 0


def test_repeated_rows_keep_exactly_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "doc_id bigint, text string")
    assert sorted((r["group_size"], r["kept"]) for r in exact_dedup.identical_texts(rows).collect()) == [(1, True), (2, False), (2, True)]


def test_huffman_codes_are_short_and_reversible():
    rng = np.random.default_rng(5)
    for n, bits in ((1, 18), (2, 18), (5, 3), (3000, 12)):
        documents = np.split((rng.zipf(1.2, 20_000) % n).astype(np.uint32), np.sort(rng.integers(0, 20_000, 40)))
        ids, counts = np.unique(np.concatenate(documents), return_counts=True)
        lengths = huffman.code_lengths(counts, bits)
        assert lengths.max() <= bits and (0.5**lengths).sum() <= 1
        book = huffman.CodeBook(ids, lengths)
        packed, checkpoints = book.pack(documents)
        found = book.unpack(packed, np.array([len(x) for x in documents]), checkpoints)
        assert all(np.array_equal(a, b) for a, b in zip(found, documents, strict=True))
    assert huffman.code_lengths(np.array([1, 1, 2, 4, 8])).tolist() == [4, 4, 3, 2, 1]


def test_token_files_hold_the_librarys_ids_in_order(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = docs.where("doc_id IS NOT NULL").unionByName(
        spark.createDataFrame([(99, "A <|endoftext|> b")], "doc_id bigint, text string"), allowMissingColumns=True
    )
    token_store.write_store(token_store.tokenize(rows, file, end_id=1), f"{scratch}/store")
    found = token_store.read_store(spark, f"{scratch}/store").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(plain(rows)), strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    token_store.write_store(token_store.tokenize(rows.limit(0), file, end_id=1), f"{scratch}/none")
    assert token_store.read_store(spark, f"{scratch}/none").count() == 0


def odd_texts(n, extra=""):
    """Short random texts of letters that change when lower-cased or composed, marks, digits and all sorts of white space."""
    rng = np.random.default_rng(9)
    characters = [*"abZ09 ,.'-\n\t", *"İıßéÉΣςσ\u0301\u0307\u0958\uac01中😀\xa0\u2003\x1c\x00ſK", *extra]
    return ["".join(rng.choice(characters, rng.integers(0, 30))) for _ in range(n)]


def test_any_text_gets_the_librarys_token_ids(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["EVİ,", "İKİ.", "don't 'stuff we'll", "a" * 500 + " b", *odd_texts(20_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["ids"] for r in token_store.tokenize(rows, file, end_id=1).collect()}
    for k, expected in enumerate(Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(found[k], "<u4").tolist() == [*expected.ids, 1], texts[k]


def test_a_full_segment_table_starts_anew():
    lengths = lambda segments: [[len(s)] * (len(s) % 3) for s in segments]
    table, words = segments.SegmentTable(lengths, most=50), [f"{'x' * (k % 40)}{k}" for k in range(300)] + ["y" * 999]
    for turn in range(20):
        rng = np.random.default_rng(turn)
        texts = [" ".join(rng.choice(words, rng.integers(0, 12))) for _ in range(8)]
        t = TextBytes(pa.array(texts))
        found = [ids.tolist() for ids in table.texts(t, *t.words())]
        assert found == [[i for w in text.split() for i in [len(w)] * (len(w) % 3)] for text in texts]


def test_pieces_equal_the_library(docs):
    with open(pieces.default_model_file(), "rb") as file:
        own = pieces.PieceEncoder(file.read())
    texts = [text for _, text in plain(docs)] + ["  two  spaces ", "\n a", "▁", "<s> x</s>", "中文 😀", "\x00", "x" * 3000]
    texts += odd_texts(20_000, "▁▁  the")
    expected = own.library.encode(texts, add_eos=True)
    assert [x.tolist() for x in own.encode(texts)] == expected
    # The agenda alone, without the library's check of new segments.
    assert own.merge("▁hello") == own.library.encode("hello")
    rows = {r["doc_id"]: (r["ids"], r["decoded"]) for r in pieces.encode_pieces(docs, pieces.default_model_file()).collect()}
    assert rows[6] == (expected[6], own.library.decode(expected[6])) and rows[0] == ([own.library.eos_id()], "")


def test_near_duplicates_match_brute_force(spark):
    texts = [sentence(k) for k in range(40)] + [" ".join([*sentence(k % 5).split()[:-1], f"new{k}"]) for k in range(60)]
    texts += [None, "", "one two", "one two", sentence(7)]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in linked[i])]) for i in range(len(texts))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(rows).collect()}
    assert found == {i: (classes[i], len(linked[i])) for i in range(len(texts))}
    assert jaccard_join.near_duplicates(rows.limit(0)).count() == 0


def test_similar_texts_meet_in_buckets_split_again():
    rng = np.random.default_rng(8)
    one = rng.integers(0, 2**32, (4000, jaccard_join.TOKENS), np.uint32)
    other = one.copy()
    other[:, :12] += np.uint32(1)  # 52 of 64 min-hashes agree
    met = np.zeros(len(one), bool)
    for rows, paths in jaccard_join.first_buckets(np.concatenate([one, other]), 0.8, 0.999):
        for _ in range(jaccard_join.MORE_SPLITS):
            chosen, paths = jaccard_join.choose(paths, np.concatenate([one, other])[rows], 0.8)
            rows = rows[chosen]
        first = rows < len(one)
        met[rows[first][np.isin(paths[first], paths[~first])]] = True
    assert met.mean() > 0.996


def test_bucket_split_from_a_later_piece_on_keeps_links_to_earlier_pieces():
    rng = np.random.default_rng(9)
    alike, *others = rng.integers(0, 2**32, (101, jaccard_join.TOKENS), np.uint32)
    parts = np.array([alike] * 5000), np.array([*others, alike] + others[:1] * 4000), np.array([alike])
    batches, start = [], 0
    for part in parts:
        columns = [pa.array(np.zeros(len(part), np.int64)), pa.array(np.arange(start, start + len(part))), pa.array([x.tobytes() for x in part], pa.binary())]
        batches.append(pa.RecordBatch.from_arrays(columns, names=["path", "id", "signature"]))
        start += len(part)
    rows = [r for batch in jaccard_join._compared(iter(batches), 0.8, 0) for r in batch.to_pylist()]
    assert {r["a"] for r in rows if r["b"] == 0} == {*range(5000), 5100, start - 1}
    assert {r["a"] for r in rows if r["path"] is not None} <= set(range(5000, start))


def test_mix_meets_targets_and_limits(spark, docs):
    rows = [(k, sentence(k, 1 + k % 50), ["a", "b", "c", None][min(k % 9, 3)]) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixed_sizes(table).collect()
    assert found and sorted(found) == sorted(mixing.mixed_sizes(table.repartition(7)).collect())
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(sum(r["size"] for r in found))
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 50 and own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    assert mixing.mix_documents(table).count() == sum(r["copies"] for r in found)
    assert mixing.mixed_sizes(docs).count() == docs.count() and mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]
    judged = quality.score_quality(*tables).join(tables[1], "doc_id").where("held_out").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.97


def test_quality_of_odd_rows_and_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    assert quality.score_quality(docs, labels).count() == docs.count()
    assert {r["score"] for r in quality.score_quality(docs, labels).collect()} == {0.5}


def test_personal_data_formats_and_contexts(spark):
    # All numbers and addresses are made up for the test.
    text = "é x.y@a-b.example.com 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 or +1 (555) 010-9999 end@"
    found = personal_data.known_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [
        ("email", "x.y@a-b.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    numbers = [f"+1 (555) 010-{k:04d}" for k in range(40)] + ["5550123"]
    rows = spark.createDataFrame([(k, f"call our desk number {n} today") for k, n in enumerate(numbers)] + [(98, None), (99, "")], "doc_id bigint, text string")
    by_id = {r["doc_id"]: r for r in personal_data.span_digests(personal_data.find_personal_data(rows)).collect()}
    assert by_id[40]["spans"] == "phone:21:28" and by_id[40]["n_phone"] == 0 and by_id[3]["n_phone"] == 1
    assert by_id[98]["spans"] == by_id[99]["spans"] == "" and len(by_id) == 43


def test_known_spans_match_the_plain_expressions():
    """All texts are made up for the test, from pieces that the formats are made of."""
    rng, digits = np.random.default_rng(12), lambda span: re.sub("[^0-9]", "", span)
    pieces_of = [*"0123456789", *"@.-+ ()%_é\n", "a.b", "4111 1111 1111 1111", "1.2.3", "+1 555", "255", "256", "x@y.z"]
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }

    def luhn(number):
        total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(number)))
        return total % 10 == 0

    for _ in range(20_000):
        text = "".join(rng.choice(pieces_of, rng.integers(0, 25)))
        expected = [(k, *m.span()) for k, (rule, fits) in enumerate(rules.values()) for m in re.finditer(rule, text) if fits(m.group())]
        assert personal_data.known_spans(text) == expected, text


def test_contexts_reveal_identifiers_of_any_format(spark):
    """Made-up keys and account names, far longer than usual, in contexts that others of a known format stand in."""
    rng = np.random.default_rng(13)
    key = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    texts = [f'{sentence(k, 30)} secret token = "{key(40)}" {sentence(k + 90, 20)}' for k in range(12)]
    texts += [f"{sentence(k, 9)} user{k}@mail.example.com wrote this {sentence(k + 50, 9)}" for k in range(12)]
    long_key, name = "Z9-" + "q" * 5000, "@account_" + "n" * 80
    texts += [f'{"w" * 3000} secret token = "{long_key}" end', f"{sentence(70, 9)} {name} wrote this", f"{sentence(71, 40)} order 12345 came"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.span_digests(personal_data.find_personal_data(rows)).collect()}
    place = lambda k, value: f"{texts[k].index(value)}:{texts[k].index(value) + len(value)}"
    assert found[24] == f"key:{place(24, long_key)}" and found[25] == f"email:{place(25, name)}" and found[26] == ""
    assert all(found[k].startswith("key:") for k in range(12)) and all(found[k].startswith("email:") for k in range(12, 24))
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0


def test_patterns_do_not_vouch_for_themselves(spark):
    # All values are made up for the test. Two fifths of what follows "order no" are phone numbers.
    rows = [(3 if k < 20 else -1, f"n{k}", "order no") for k in range(50)] + [(3 if k < 20 else -1, f"m{k}", "call me") for k in range(22)]
    mentions = spark.createDataFrame(rows, "kind int, value string, pattern string")
    assert [tuple(r) for r in personal_data.reliable_patterns(mentions).collect()] == [("call me", 3)]


def test_url_rules_longest_match_wins(spark):
    urls = ["https://A.example.org/es/x", "http://example.org/en/17?q", "http://example.org", "http://x.com/fr/1", "http://notorg/", "http://free-bets.example.net/", None, "none"]
    rules = [url_rules.prefix_rule("org/", "allow"), url_rules.prefix_rule("example.org/es/", "block"), url_rules.prefix_rule("example.org/en/1", "block"), url_rules.label_rule("free-bets", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = [tuple(r) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).orderBy("page_id").collect()]
    assert [(r[3], r[4]) for r in found] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"),
    ]
    assert found[0][1:3] == ("a.example.org", "/es/x") and found[6][1:3] == found[7][1:3] == ("", "")


def test_ten_thousand_rules_match_brute_force(spark):
    """Made-up hosts and rules, many of which share their tokens; no join may be a broadcast by order."""
    rng = np.random.default_rng(14)
    labels = [f"site{k}" for k in range(60)] + ["www", "shop", "news"]
    host = lambda: ".".join([*rng.choice(labels, rng.integers(1, 3)), rng.choice(["org", "com"])])
    rules = {f"{host()}/{'/'.join(rng.choice(labels, rng.integers(0, 3)))}": str(rng.choice(["allow", "block"])) for _ in range(14_000)}
    assert len(rules) > 10_000
    urls = [f"http://{host()}/{'/'.join(rng.choice(labels, rng.integers(0, 4)))}?q=1" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    table = url_rules.rule_table(spark, [url_rules.prefix_rule(rule, verdict) for rule, verdict in rules.items()])
    for r in url_rules.judge_urls(pages, table).collect():
        place = r["host"] + r["path"]
        fits = [rule for rule in rules if f".{r['host']}".endswith("." + rule.split("/")[0]) and r["path"].startswith(rule[rule.index("/") :])]
        best = min(fits, key=lambda rule: (-len(rule), rule), default=None)
        assert (r["rule"], r["verdict"]) == (best, rules[best] if best else "allow"), place


def test_spam_words_block_unknown_hosts(spark):
    # All hosts are made up for the test.
    spam = ["http://www.adult-chat.test/", "http://BestCasinos24.test/a", "http://bet365x.test", "http://pills4u.test/", "http://my-spam.test/", "http://x.ads.test/b", "http://a.test/Casino/1", "http://track.a.test/"]
    fine = ["http://alphabet.test/", "http://roads.test/downloads", "http://oil-spills.test/", "http://a.test/track/1", "http://a.test/how-to-stop-spam", "http://a.test"]
    pages = spark.createDataFrame(list(enumerate(spam + fine)), "page_id bigint, url string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.spam_rules())).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block"] * len(spam) + ["allow"] * len(fine)


def test_buckets_grow_with_the_table():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 24)) * 5
    sample = centres[rng.integers(0, 60, 3000)] + rng.standard_normal((3000, 24)) * 0.3
    few, many = (nearest_vectors.fit_tables(sample, rows, 10, 2, 0.95, 1) for rows in (20_000, 200_000_000))
    assert few.directions < many.directions and many.directions > 5
    assert many.cost(sample, 200_000_000) < 0.2 * 200_000_000
    # Buckets come in the order of all of them by their chances.
    chance = rng.dirichlet(np.ones(4), 5)
    index = nearest_vectors.HashTables(sample, 5, 10, 1, 0.9, 1)
    places, success = index._promising(chance, 100)
    every = np.sort([np.prod([chance[d, s // 4**d % 4] for d in range(5)]) for s in range(4**5)])[::-1]
    assert np.allclose(success, every[:100]) and len(set(places.tolist())) == 100


def test_nearest_vectors_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [x.tolist() for x in rng.standard_normal((3000, 16)) + 4 * rng.standard_normal((20, 16))[rng.integers(0, 20, 3000)]]
    vectors[1], vectors[2], vectors[3], vectors[5] = None, [0.0] * 16, [float("nan")] * 16, vectors[4]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 4).collect()
    usable = [k for k, v in enumerate(vectors) if k not in (1, 2, 3)]
    matrix, hits = np.array([vectors[k] for k in usable]), 0
    for query in range(4, 3000, 50):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        distance = np.sqrt(((matrix - vectors[query]) ** 2).sum(axis=1))
        true = sorted((d, k) for d, k in zip(distance, usable) if k != query)[:10]
        hits += len({k for _, k in true} & {k for _, k, _ in own})
        assert [r for r, _, _ in own] == list(range(1, 11))
    assert hits >= 0.9 * 600 and (5, 0.0) in [(r["vec_id"], r["score"]) for r in found if r["query_id"] == 4]
    few = nearest_vectors.nearest_vectors(table.where("vec_id < 7"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3] and nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_text_after_silent_elements_without_end_tags_is_read():
    for page, text in {
        "<head><title>t</title><body>a<p>b": "a b",
        "<head><meta charset=x><title>t</title>a": "a",
        "<head><script>s</script></head><p>a": "a",
        "a<select><optgroup><option>x<option>y<optgroup><option>z</select>b": "a b",
        "<div><form><p>x</form>a</div>b": "a b",
    }.items():
        tree = html_tree.PageTree(page)
        assert tree.text(np.ones(len(tree.elements), bool)) == text


def test_main_text_is_the_marked_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "u", "")], pages.schema)
    for row in main_text.extract_main_text(pages.unionByName(odd)).join(pages.select("page_id", "html"), "page_id", "left").collect():
        article = re.search("<article>(.*?)</article>", row["html"] or "", re.S)
        words = html.unescape(re.sub("<[^>]*>", "", re.sub("</?(p|h1|br)[^>]*>", " ", article[1]))).split() if article else []
        assert row["text"] == " ".join(words) and row["n_chars"] == len(row["text"])


def test_main_text_of_pages_without_blocks(spark):
    plain, menu = sentence(4, 90), '<nav><a href="/">home</a> <a href="/a">news</a></nav>'
    bare = [plain, plain.replace(" ", "<br>", 3), f"<b>{plain}</b> end", f"{menu}{plain}", f"<html><body>{plain}</body></html>"]
    rows = spark.createDataFrame([(k, "u", page) for k, page in enumerate(bare)], "page_id bigint, url string, html string")
    found = main_text.extract_main_text(rows).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [plain, plain, f"{plain} end", plain, plain]
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_main_text_without_telling_names(spark):
    """No page of the table names its article, and none of its menu, side column or footer may come along."""
    tags = ["<div>{}</div>", "<section>{}</section>", "<table><tr><td>{}</td></tr></table>", '<div class="col-8"><div>{}</div></div>']
    around = (
        '<html><body><div><ul><li><a href="/">Home</a></li><li><a href="/n">All news</a></li><li><a href="/c">Contact</a></li></ul></div>'
        '{}<div class="sidebar"><p>Most read this week</p></div><footer>All rights reserved</footer></body></html>'
    )
    rows, expected = [], []
    for k in range(40):
        parts = [sentence(k, 6), *(sentence(100 * k + n, 15 + 9 * (n + k % 4)) for n in range(3 + k % 5))]
        article = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{part}</p>" for part in parts[1:])
        rows.append((k, "u", around.format(tags[k % 4].format(article))))
        expected.append(" ".join(parts))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == expected
