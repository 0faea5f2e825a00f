"""Text statistics, base rules and robust outliers for document quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import ASCII_SPACE, let, stage, stage_dir, with_row_key

#: Words in a window that counts as repeated when a text has it twice.
WINDOW = 8


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of :data:`WINDOW` words that the text has more than once."""

    def covered(grams: Column) -> Column:
        """Sort the windows by hash; equal neighbours are repeats. Then add up the words they cover."""
        ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
        repeats = let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["gram"].eqNullSafe(x["gram"]))
                     | (F.get(s, i + 1)["gram"].eqNullSafe(x["gram"]))), lambda x: x["place"])))
        return F.aggregate(
            repeats, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    # Two, four, then eight words in one hash; the last seven places start no whole window.
    widen = lambda hashes, by: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + by)))
    grams = let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(widen(one, 1), lambda two: let(
        widen(two, 2), lambda four: F.slice(widen(four, 4), F.lit(1), F.size(four) - (WINDOW - 1)))))
    counted = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))
    return F.when(F.size(words) >= WINDOW, counted).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text; a null text has none of anything.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_capitals (A-Z), n_echoes (words equal to the word before), n_dup_lines
    (lines with a word, equal to an earlier line), n_repeat_words (see
    :func:`repeated_words`).
    """
    spaces = " \t\n\x0b\f\r"

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(spaces)) != "")
        words = F.filter(F.split(t, ASCII_SPACE), lambda w: w != "")
        marks = F.regexp_replace(t, "[^#*$%&|<>A-Z]+", "")
        by_word = let(words, lambda ws: F.struct(
            F.size(ws).alias("n"), F.char_length(F.array_join(ws, "")).alias("chars"), repeated_words(ws).alias("repeat"),
            F.size(F.filter(ws, lambda w, i: w.eqNullSafe(F.get(ws, i - 1)))).alias("echoes")))
        by_mark = let(marks, lambda m: F.struct(
            F.char_length(m).alias("n"), F.char_length(F.translate(m, "#*$%&|<>", "")).alias("capitals")))
        dup_lines = let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
        return let(F.struct(by_word.alias("w"), by_mark.alias("m"), dup_lines.alias("dup")), lambda s: F.struct(*[
            count.cast("long").alias(name) for name, count in (
                ("n_words", s["w"]["n"]), ("word_chars", s["w"]["chars"]),
                ("n_symbols", s["m"]["n"] - s["m"]["capitals"]), ("n_capitals", s["m"]["capitals"]),
                ("n_echoes", s["w"]["echoes"]), ("n_dup_lines", s["dup"]), ("n_repeat_words", s["w"]["repeat"]))]))

    return let(F.coalesce(text, F.lit("")), counts)


#: The transformed statistics that outliers are judged by; added words keep short texts from standing out.
FEATURES = {
    "word_length": "ln((word_chars + 100) / (n_words + 20))",
    "symbols": "sqrt(n_symbols / (word_chars + 100))",
    "capitals": "sqrt(n_capitals / (word_chars + 100))",
    "echoes": "sqrt(n_echoes / (n_words + 20))",
}
#: The share of a group's documents that its centre and spread are taken from. Odd documents have no
#: say as long as they are fewer than the rest.
CORE = 0.5
#: The spread of the whole group over that of its core, for normal data of four features.
CORE_FACTOR = 2.11
#: A standard deviation that every feature has at least. Most texts have no symbols at all, and the
#: first one isn't an outlier yet.
LEAST_SPREAD = 0.05
#: Concentration steps; each leaves the determinant of the core's covariance smaller or equal.
STEPS = 3
#: Documents of its language that a source's own documents are weighed against.
PRIOR_DOCS = 50
#: The squared distance that one normal document in 10,000 exceeds with four features.
FARTHEST = 23.5


def distance(features: list[str], prefix: str = "") -> Column:
    """The squared Mahalanobis distance of a row's features from ``{prefix}centre`` under ``{prefix}spread``.

    Solves with the Cholesky factor of the covariance, written out as columns.
    """
    n = len(features)
    mean, cov = F.col(f"{prefix}centre"), F.col(f"{prefix}spread")

    def solve(factor: dict, solved: list[Column], i: int) -> Column:
        """Row ``i`` of the factor, then of the solution, each worked out once."""
        if i == n:
            return sum((y * y for y in solved[1:]), solved[0] * solved[0])
        row = []
        for j in range(i):
            below = cov[i * n + j]
            for k in range(j):
                below = below - row[k] * factor[j, k]
            row.append(below / factor[j, j])
        square = cov[i * n + i]
        for value in row:
            square = square - value * value

        def go_on(r: Column) -> Column:
            known = factor | {(i, j): r[j] for j in range(i + 1)}
            rest = F.col(features[i]) - mean[i]
            for j in range(i):
                rest = rest - r[j] * solved[j]
            return let(rest / r[i], lambda y: solve(known, [*solved, y], i + 1))

        # The least spread keeps every pivot positive; rounding can't take it below its hundredth.
        return let(F.array(*row, F.sqrt(F.greatest(square, F.lit(LEAST_SPREAD ** 2 / 100)))), go_on)

    return solve({}, [], 0)


def robust_groups(rows: DataFrame, by: list[str], folder: str) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group: (``by``, n_core, centre, spread).

    Starts at the medians. Each step keeps the half of the group
    that lies nearest and takes their mean and covariance, so a minority of odd
    documents has no say. All steps are grouped aggregates over all rows.
    """
    names = list(FEATURES)
    n = len(names)
    floor = lambda i, j: F.lit(LEAST_SPREAD ** 2 if i == j else 0.0)
    groups = rows.groupBy(*by).agg(F.array(*[F.percentile_approx(c, 0.5) for c in names]).alias("centre")).withColumn(
        "spread", F.array(*[F.lit(1.0 if i == j else 0.0) for i in range(n) for j in range(n)]))
    for step in range(STEPS):
        groups = stage(groups.withColumnsRenamed({c: f"of_{c}" for c in by}), folder, f"{by[-1]}{step}")
        same = F.lit(True)
        for column in by:
            same = same & F.col(column).eqNullSafe(F.col(f"of_{column}"))
        far = rows.join(groups, same).select(*by, *names, distance(names).alias("far"))
        limits = far.groupBy(*by).agg(F.percentile_approx("far", CORE, 1000).alias("limit")).withColumnsRenamed(
            {c: f"of_{c}" for c in by})
        groups = far.join(limits, same).where("far <= limit").groupBy(*by).agg(
            F.count("*").alias("n_core"), F.array(*[F.avg(c) for c in names]).alias("centre"),
            F.array(*[F.covar_pop(a, b) * CORE_FACTOR + floor(i, j)
                      for i, a in enumerate(names) for j, b in enumerate(names)]).alias("spread"))
    return stage(groups, folder, f"{by[-1]}_core")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  language: str = "lang", source: str = "source") -> DataFrame:
    """(row_id, row_text, the counts of :func:`text_statistics`, base_failed, far, kept) for each document.

    The base rule rejects texts of fewer than 20 words and those with over 30 %
    of their words in repeated windows. Among the others the outliers of their
    language and source go: those whose transformed statistics lie farther from
    the robust centre than :data:`FARTHEST`. ``far`` is that squared distance.
    The estimate of a source is weighed with that of its language, so a source
    with few documents is judged mostly like its language.

    A null text has no words and fails. Null languages and sources are groups
    like others. Repeated rows are judged alike.
    """
    folder = stage_dir(docs.sparkSession, "quality")
    rows = with_row_key(docs, key, text).select(
        "row_id", "row_text", F.col("doc").getField(language).alias("of_language"),
        F.col("doc").getField(source).alias("of_source"), text_statistics(F.col("whole_text")).alias("counts"))
    counted = rows.select("row_id", "row_text", "of_language", "of_source", "counts.*")
    counted = stage(counted.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
                    .withColumns({name: F.expr(sql) for name, sql in FEATURES.items()}), folder, "counted")
    names = list(FEATURES)
    passed = counted.where("NOT base_failed").select("of_language", "of_source", *names)
    passed = passed.withColumnsRenamed({"of_language": "language", "of_source": "site"})
    languages = robust_groups(passed.drop("site"), ["language"], folder)
    sites = robust_groups(passed, ["language", "site"], folder)
    own, common = sites.alias("own"), languages.alias("common")
    weight = F.col("own.n_core") / (F.col("own.n_core") + PRIOR_DOCS)
    blend = lambda c: F.zip_with(f"own.{c}", f"common.{c}", lambda a, b: a * weight + b * (1 - weight)).alias(c)
    groups = own.join(common, F.col("own.language").eqNullSafe(F.col("common.language"))).select(
        "own.language", "own.site", blend("centre"), blend("spread"))
    judged = counted.join(groups, F.col("of_language").eqNullSafe(F.col("language"))
                          & F.col("of_source").eqNullSafe(F.col("site")), "left")
    return (judged.withColumn("far", F.when(~F.col("base_failed"), distance(names)))
            .select("row_id", "row_text", "n_words", "word_chars", "n_symbols", "n_capitals", "n_echoes", "n_dup_lines",
                    "n_repeat_words", "base_failed", "far",
                    (~F.col("base_failed") & (F.col("far") <= FARTHEST)).alias("kept")))


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text",
              language: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps."""
    rejected = judge_quality(docs, key, text, language, source).where("NOT coalesce(kept, false)").select(
        F.col("row_id").alias("out_id"), F.col("row_text").alias("out_text"))
    return with_row_key(docs, key, text).join(
        rejected, (F.col("row_text") == F.col("out_text")) & F.col("row_id").eqNullSafe(F.col("out_id")),
        "left_anti").select("doc.*")
