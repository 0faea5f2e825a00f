"""The queries' own columns against plain Python, over small tables made up for the tests, odd and empty ones too."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowlake.llm import decontaminate, queries, url_filter

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
NOTICES = ["All rights reserved.", "Licensed CC BY 4.0", "the GNU General   Public\nLicense", "cc-by", "all rights; reserved"]


def made_up_rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    texts = ["\n".join(line(rng.randint(5, 30)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [f"{line(25)} {rng.choice(NOTICES)} {line(9)}\n{rng.choice(NOTICES)}" for _ in range(20)]
    texts += [None, "", " \n\t\n", "#$% *&|<> a\x0bb", "one\none \n one\none", (line(9) + "\n") * 9, "x" * 30_000, texts[0], texts[1] + " new"]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", None]), None if t is None else len(t)) for i, t in enumerate(texts)]


URLS = ["http://A.example.net/en/x?y", "x.net/a", None, "", "https://net#z", "ftp://b.org/fr", "ftp://b.org/fr/1", "a://ads.com/x",
        "https://example.com/de/?q", "https://example.com/DE/", "http://", "://spam-bets.io", "http://x.org//fr/", "http://x.org/a://b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = made_up_rows()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, u, "<p>x") for i, u in enumerate(URLS + URLS[:3])], PAGES).write.parquet(f"{folder}/pages.parquet")
    held = " ".join(rows[5][1].split()[:20])
    spark.createDataFrame([(1, held), (2, "no such words here at all")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_licence_columns(spark, tables, documents):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = queries.scan_licenses(spark, tables).collect()
    assert len(rows) == len(documents)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), documents[row.doc_id]))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts, labels = [p[0] for p in places], sorted({p[1] for p in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.labels.split(",") == sorted(set(row.labels.split(","))) and 0 <= row.score <= 1
    assert sum(r.n_base > 0 for r in rows) > 10


def test_quality_columns(spark, tables, documents):
    for row in queries.judge_documents(spark, tables).collect():
        text = documents[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(8)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert row.kept in (False, not failed)


def test_url_columns(spark, tables):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = queries.judge_urls(spark, tables).collect()
    assert len(rows) == len(URLS) + 3
    for row in rows:
        _, found, rest = ((URLS + URLS[:3])[row.page_id] or "").partition("://")
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if found else "").groups()
        fits = [r for r in rules if f".{host.lower()}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        blocked = set(re.split("[.-]", host.lower())) & set(queries.BLOCKED_TERMS)
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, rule, rules.get(rule, "block" if blocked else "allow"))


def test_queries_of_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "pages", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.bpe_digests, queries.judge_urls, queries.scan_licenses, queries.count_unigram_tokens,
                  queries.find_benchmark_items, queries.judge_documents, queries.rate_toxicity, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_keeps_one_of_each_clean_document(spark, tables, documents):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    good = {r.doc_id for r in queries.judge_documents(spark, tables).where("kept").collect()}
    held = {r.doc_id for r in queries.find_benchmark_items(spark, tables).collect()}
    groups = collections.defaultdict(list)
    for r in queries.group_near_duplicates(spark, tables).collect():
        groups[r.component_id].append(r.doc_id)
    assert held == {5}
    # The only lines in three documents are notices, too short to change what else happens to a document.
    assert set(rows) == {min(set(g) & good) for g in groups.values() if set(g) & good} - held
    digests = {r.doc_id: r for r in queries.bpe_digests(spark, tables).collect()}
    cut = {r.doc_id for r in queries.drop_repeated_lines(spark, tables).where("n_dropped > 0").collect()}
    assert cut and all(rows[i].n_tokens < digests[i].n_tokens for i in cut & set(rows))
    for doc_id in set(rows) - cut:
        row = rows[doc_id]
        assert hashlib.sha256(row.token_ids).hexdigest() == digests[doc_id].ids_sha256 and row.n_tokens == digests[doc_id].n_tokens
        assert hashlib.sha256(row.decoded.encode()).hexdigest() == digests[doc_id].decoded_sha256


def test_text_item_ids_and_many_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "h i j k l m"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([("first", "a b c d e f"), ("second", "h i j k l"), (None, "c d e f g")], "item_id string, text string")
    for chars in (1 << 20, 5):
        monkeypatch.setattr(decontaminate, "ITEM_CHARS", chars)
        found = decontaminate.find_items(docs, items).select("doc_id", F.explode("held_items.item_id").alias("item"))
        assert {tuple(r) for r in found.collect()} == {(1, "first"), (1, None), (2, "second")}


def test_listed_hosts_keep_columns_with_any_name(spark):
    pages = spark.createDataFrame([("a.com", 1, True), ("b.com", 2, None), (None, 3, None), ("a.com", 1, True)],
                                  "host string, HOST_HASH int, is_listed_in_0 boolean")
    listed = spark.createDataFrame([("a.com",), ("z.com",), ("",), (None,)], "host string")
    rows = url_filter.listed_hosts(pages, listed).collect()
    assert sorted((r.HOST_HASH, r.is_listed) for r in rows) == [(1, True), (1, True), (2, False), (3, False)]
    assert rows[0].asDict().keys() == {"host", "HOST_HASH", "is_listed_in_0", "is_listed"}
    assert url_filter.listed_hosts(pages.limit(0), listed).collect() == []
