"""Each operator applied to a folder of tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import bpe, decontaminate, html_extract, licenses, line_dedup, near_dedup, quality, sharding, token_counts, toxicity, url_filter
from flowlake.sources.tables import scan_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file."""
    with open(vocabulary(name, folder), encoding="utf-8") as file:
        return file.read()


def bpe_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    definition = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    return bpe.code_texts(docs, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of nearly equal bytes."""
    docs = scan_table(spark, "documents", tables_dir)
    return sharding.assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 20 characters and more that three documents share, but for the last holder."""
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_chars=20, min_docs=3).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the document with the group's smallest id is kept."""
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    return near_dedup.near_duplicates(docs).select(
        F.col("row_id").alias("doc_id"), "n_shingles", "component_id",
        F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the share of the item's shingles it has."""
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    found = decontaminate.find_items(docs, scan_table(spark, "benchmark", tables_dir))
    return found.select("doc_id", F.explode("held_items").alias("held")).select("doc_id", "held.item_id", "held.share")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether base rules and the outlier test keep it."""
    judged = quality.judge_quality(scan_table(spark, "documents", tables_dir))
    return judged.select(F.col("row_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "far")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, with the places of the three base phrases."""
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    found = licenses.find_licenses(docs)
    start = F.transform("phrases", lambda p: p["start"])
    named = F.array_union(F.transform("phrases", lambda p: p["label"]), F.transform("detections", lambda d: d["label"]))
    sure = F.array_max(F.transform("detections", lambda d: d["weight"]))
    return found.select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).cast("long").alias("first_word"), F.array_max(start).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join(F.array_sort(named), ",").alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size("phrases") > 0, licenses.PHRASE).otherwise(0.0)).alias("score"))


def extract_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = scan_table(spark, "pages", tables_dir).select("page_id", "url", "html")
    articles = html_extract.extract_articles(pages, html_extract.train_trees(spark))
    return articles.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


#: Hosts and paths with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of a host name that put it on the block list.
BLOCKED_TERMS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "viagra"]


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL: by the longest rule, else by whether its host is on the block list.

    The block list has the hosts of which a name part, between dots and hyphens, is a blocked term.
    """
    urls = scan_table(spark, "pages", tables_dir).select("page_id", "url")
    pages = urls.select("page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    terms = F.array(*[F.lit(t) for t in BLOCKED_TERMS])
    blocked = pages.select("host").distinct().where(F.arrays_overlap(F.split("host", "[.-]"), terms))
    judged = url_filter.listed_hosts(pages, blocked).withColumn(
        "rule", url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES))
    return judged.select("page_id", "host", "path", F.col("rule.rule").alias("rule"), F.coalesce(
        "rule.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))


def count_unigram_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, and the score of its best segmentation."""
    import sentencepiece  # only this function needs the package

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model", tokenizer_dir))
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, pieces).select("doc_id", "token_count.n_tokens", "token_count.score")


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a lexicon learned from four fifths of the labelled ones."""
    docs = scan_table(spark, "documents", tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = scan_table(spark, "labels", tables_dir).where(~held_out)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, lexicon, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
