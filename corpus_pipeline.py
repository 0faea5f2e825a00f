"""From raw documents to token ids: quality rules, line and near-duplicate removal, decontamination, encoding.

Each stage is a function of (spark, docs, tables_dir) and works on all that the
stage before it kept. ``run`` writes every stage's result to the cluster's
shared folder and reads it again, so a lost executor never costs a finished
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from flowlake.llm.frames import stage, stage_dir, with_text
from flowlake.llm.queries import read_vocabulary
from flowlake.sources.tables import scan_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source.

    A null text has no words, so it goes. Null languages and sources are groups
    of their own. Repeated rows go or stay together, with all their columns.
    """
    return quality.keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that several share, but for the last holder of each.

    No row goes. A null text becomes empty, a column ``n_chars`` follows the
    text, and other columns stay. Repeated rows lose the same lines.
    """
    return with_text(line_dedup.drop_shared_lines(docs), docs.columns, "text", F.col("kept_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, with all its columns.

    Documents without words are in no group and stay. Of rows equal in id and text one stays.
    """
    return near_dedup.keep_one_of_each(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns; null and empty texts hold none."""
    found = decontaminate.find_items(docs, scan_table(spark, "benchmark", tables_dir))
    return found.where(F.size("held_items") == 0).drop("held_items")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, lang, source, token_ids, decoded, n_tokens): packed token ids of every document and their text.

    A null text has no tokens. Repeated rows stay; columns besides these are left out.
    """
    coded = bpe.code_texts(docs.select("doc_id", "lang", "source", "text"), read_vocabulary("word_bpe_49k.json"))
    return coded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark items", benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``tables_dir``."""
    folder = stage_dir(spark, "corpus")
    docs = scan_table(spark, "documents", tables_dir)
    for i, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, tables_dir), folder, f"stage{i}")
    return docs
