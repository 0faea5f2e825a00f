"""Toxicity scores by a weighted lexicon of word beginnings, found in texts with look-alike characters undone."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.frames import add_column, stage, stage_dir

#: Labelled rows that a lexicon is learned from, at most.
LABELLED_ROWS = 20_000
#: Word beginnings that are considered, and exception phrases that are kept, at most.
MAX_ENTRIES = 5_000
#: Letters of a word beginning.
SHORTEST, LONGEST = 4, 12
#: Times that one text counts for one word.
WORD_CAP = 3
#: A beginning enters the lexicon if so many toxic texts' words have it, so many times as often as other
#: texts' words, and with so much evidence (a likelihood ratio statistic; chance alone stays below 25).
LEAST_SEEN, LEAST_RATIO, LEAST_EVIDENCE = 8, 3.0, 25.0
#: Places in other texts that make a phrase an exception.
LEAST_EXCEPTION = 3
#: Words added to each text's length, so that one match in a very short text doesn't weigh all.
LENGTH_PRIOR = 20

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɑ": "a", "ɡ": "g", "ʟ": "l",
}
#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Full-width forms of ASCII characters lie so far above them.
FULL_WIDTH = 0xFEE0

_FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES
                      | {chr(c + FULL_WIDTH): SUBSTITUTES.get(chr(c), chr(c)) for c in range(0x21, 0x7F)})
_UNSEEN = re.compile("[­​-‏⁠﻿]")
_WORD = re.compile(r"[^\W\d_]+")


def folded_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with look-alikes and substitutes as the letters they stand for."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSEEN.sub("", text)
    return _WORD.findall(text.translate(_FOLD))


class Lexicon(NamedTuple):
    """What scores a text: weights of word beginnings, phrases in which they don't count, and the curve."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 0.0
    intercept: float = 0.0


class Matcher:
    """An Aho-Corasick automaton over a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            # A folded 1 is an i; it may have stood for an l.
            for written in {entry, entry.replace("l", "i")}:
                self.automaton.add_word(" " + written, (len(written), weight))
        for phrase in lexicon.exceptions:
            # The space after the phrase isn't part of the span that it covers.
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[int, float]]:
        """(start, weight) of each word that begins like an entry, outside of exceptions; starts as in joined text."""
        if not len(self.automaton) or not words:
            return []
        found, spans = [], []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length
            if weight is None:
                spans.append((start, end))
            else:
                found.append((start, weight))
        if spans:
            found = outside(found, spans)
        return found

    def density(self, text: str | None) -> float:
        """The weight of all matches for each word of the text."""
        words = folded_words(text)
        return sum(weight for _, weight in self.matches(words)) / (len(words) + LENGTH_PRIOR)


def outside(found: list[tuple[int, float]], spans: list[tuple[int, int]]) -> list[tuple[int, float]]:
    """The matches that start in none of the spans; both are walked once, in order."""
    kept, covered, spans = [], -1, iter(sorted(spans))
    start, end = next(spans)
    for place, weight in sorted(found):
        while start <= place:
            covered = max(covered, end)
            start, end = next(spans, (math.inf, 0))
        if place >= covered:
            kept.append((place, weight))
    return kept


def exploded(labelled: DataFrame, find: Callable[[str | None], dict[str, int]]) -> DataFrame:
    """(name, n, toxic): what ``find`` counts in each text, :data:`WORD_CAP` at most, with the text's label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts, labels = [], [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = find(text)
                names += found
                counts += (min(n, WORD_CAP) for n in found.values())
                labels += [toxic] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(counts, pa.int64()), pa.array(labels, pa.int32())],
                names=["name", "n", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(run, "name string, n bigint, toxic int")


def by_label(rows: DataFrame) -> DataFrame:
    """(name, toxic_n, other_n)"""
    return rows.groupBy("name").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic_n"),
                                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other_n"))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from ``labelled``, a table of (text, toxic) with labels 0 and 1.

    It takes the word beginnings that toxic texts have far more often, then
    the phrases of up to two words around them that other texts have as often,
    and at last fits a logistic curve to the density of matches. Without
    texts of both kinds the lexicon is empty, and all texts get one score: the
    share of toxic ones, or a quarter if nothing is known.
    """
    spark = labelled.sparkSession
    folder = stage_dir(spark, "toxicity")
    # Dealt to all cores, as each of the following passes reads whole texts.
    labelled = stage(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
                     .repartition(spark.sparkContext.defaultParallelism), folder, "labelled")
    texts = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    share = (texts.toxic + 0.5) / (texts.n + 2)
    prior = Lexicon({}, [], intercept=math.log(share / (1 - share)))
    if texts.toxic in (0, texts.n):
        return prior
    words = stage(by_label(exploded(labelled, lambda text: Counter(folded_words(text)))), folder, "words")
    total = words.agg(F.sum("toxic_n").alias("toxic"), F.sum("other_n").alias("other")).first()
    if not total.toxic or not total.other:
        return prior
    weights = word_beginnings(words, total.toxic, total.other)
    if not weights:
        return prior
    matcher = Matcher(Lexicon(weights, []))

    def phrases(text: str | None) -> dict[str, int]:
        words = folded_words(text)
        starts = {start for start, _ in matcher.matches(words)}
        held, place = [], 0
        for i, word in enumerate(words):
            if place in starts:
                held += [word, *(" ".join(words[j:j + 2]) for j in (i - 1, i) if 0 <= j < len(words) - 1)]
            place += len(word) + 1
        return Counter(held)

    harmless = F.col("toxic_n") / total.toxic < 2 * F.col("other_n") / total.other
    exceptions = (by_label(exploded(labelled, phrases)).where((F.col("other_n") >= LEAST_EXCEPTION) & harmless)
                  .orderBy(F.desc("other_n"), "name").limit(MAX_ENTRIES))
    lexicon = Lexicon(weights, [row.name for row in exceptions.select("name").collect()])
    measured = score_column(labelled, Matcher(lexicon).density, "density")
    curve = LogisticRegression(featuresCol="density", labelCol="toxic", regParam=1e-4).fit(
        measured.select(array_to_vector(F.array("density")).alias("density"), "toxic"))
    # A lexicon never makes a text with more matches less toxic.
    return lexicon._replace(slope=max(0.0, float(curve.coefficients[0])), intercept=float(curve.intercept))


def word_beginnings(words: DataFrame, toxic_words: int, other_words: int) -> dict[str, float]:
    """The beginnings that tell toxic texts best, none of which begins another, with the logarithm of their ratio."""
    share = toxic_words / (toxic_words + other_words)
    seen = F.col("toxic_n") + F.col("other_n")
    part = lambda n, expected: F.when(n > 0, 2 * n * F.log(n / expected)).otherwise(0.0)
    starts = (words.where(F.char_length("name") >= SHORTEST)
              .select(F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.least(F.char_length("name"), F.lit(LONGEST))),
                                            lambda n: F.substring("name", F.lit(1), n))).alias("start"), "toxic_n", "other_n")
              .groupBy("start").agg(F.sum("toxic_n").alias("toxic_n"), F.sum("other_n").alias("other_n"))
              .withColumn("evidence", part(F.col("toxic_n"), seen * share) + part(F.col("other_n"), seen * (1 - share)))
              .withColumn("ratio", (F.col("toxic_n") + 0.5) / toxic_words / ((F.col("other_n") + 0.5) / other_words))
              .where((F.col("toxic_n") >= LEAST_SEEN) & (F.col("ratio") >= LEAST_RATIO) & (F.col("evidence") >= LEAST_EVIDENCE)))
    weights: dict[str, float] = {}
    # Of beginnings with equal evidence, the longest says it all.
    for row in starts.orderBy(F.desc("evidence"), F.desc(F.char_length("start")), "start").limit(MAX_ENTRIES).collect():
        if not any(row.start.startswith(w) or w.startswith(row.start) for w in weights):
            weights[row.start] = math.log(row.ratio)
    return weights


def score_column(docs: DataFrame, score: Callable[[str | None], float], output: str, text: str = "text") -> DataFrame:
    return add_column(docs, output, T.DoubleType(), lambda batch: pa.array(
        (score(t.as_py()) for t in batch.column(text)), pa.float64()))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                    text: str = "text", rows: int = LABELLED_ROWS) -> DataFrame:
    """(text, toxic) of up to ``rows`` labelled documents, chosen by the hash of their key.

    Null labels don't count; a key with several labels has the largest.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("labelled_key"))
              .agg(F.max(label).alias("toxic")).orderBy(F.xxhash64("labelled_key"), "labelled_key").limit(rows))
    texts = docs.select(F.col(key).alias("text_key"), F.col(text).alias("text"))
    # At most ``rows`` keys and labels are sent to every task.
    return texts.join(F.broadcast(chosen), F.col("text_key") == F.col("labelled_key")).select("text", "toxic")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` plus ``output``: how likely each whole text is toxic, from 0 to 1.

    Matches weigh by what their beginnings are worth, divided by the number of
    words. Null and empty texts have none and get the curve's lowest score.
    Repeated rows get equal scores, an empty table gives an empty one, and
    other columns pass through.
    """
    matcher = Matcher(lexicon)

    def score(value: str | None) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, lexicon.intercept + lexicon.slope * matcher.density(value)))))

    return score_column(docs, score, output, text)
