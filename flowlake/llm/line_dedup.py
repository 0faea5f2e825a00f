"""Removing lines that many documents share, with sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.frames import let, lower_ascii, stage, stage_dir, with_row_key

#: Batches that one corpus is taken in, from the largest document ids down.
BATCHES = 4
#: Runs of one level that are merged into one run of the next.
FAN_OUT = 3
#: A line that has more than this share of all places is joined without a shuffle; there are fewer such lines than this.
FREQUENT = 4096
#: Two 64-bit hashes name a line, so that even 10^12 lines hardly ever clash.
LINE = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


class LineRuns:
    """Lines met so far, as sorted runs of their hashes in levels.

    A new batch is one more run. When a level holds ``fan_out`` runs they are
    merged into one run of the next level, so a line is rewritten a few times
    at most and a lookup reads few runs. Runs are Parquet tables that no later
    step changes. The old runs stay until their folder is removed.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = FAN_OUT):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def all(self) -> DataFrame | None:
        """The rows of all runs."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if runs else None
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose line is in no run: one merge anti-join."""
        known = self.all()
        return lines if known is None else lines.join(known.select(*LINE).hint("merge"), LINE, "left_anti")

    def add(self, lines: DataFrame) -> None:
        """Write ``lines`` as a new run and merge the levels that are full."""
        self.levels[0].append(self._write(lines))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_out:
                break
            merged = runs[0]
            for run in runs[1:]:
                merged = merged.unionByName(run)
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []

    def _write(self, lines: DataFrame) -> DataFrame:
        self.written += 1
        return stage(lines.repartitionByRange(*LINE).sortWithinPartitions(*LINE), self.folder, f"run{self.written}")


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The places to drop: (row_id, row_text, places), places sorted from 0, no row for untouched documents.

    Lines whose key has ``min_chars`` code points and that ``min_docs``
    documents hold stay only in the one with the largest id.
    """
    spark = docs.sparkSession
    folder = stage_dir(spark, "lines")
    rows = with_row_key(docs, key, text)
    places = stage(
        rows.select("row_id", "row_text", F.posexplode(F.split("whole_text", "\n")).alias("place", "line"))
        .select("row_id", "row_text", "place", line_key(F.col("line")).alias("line_key"))
        .where(F.char_length("line_key") >= min_chars)
        .select("row_id", "row_text", "place", F.xxhash64("line_key").alias("line_hash"),
                F.xxhash64(F.lit("check"), "line_key").alias("line_check")), folder, "places")
    # Each document counts once for a line, and documents without an id count as one.
    holders = places.groupBy(*LINE, "row_id").agg(F.count("*").alias("n"))
    common = stage(holders.groupBy(*LINE).agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_places"))
                   .where(F.col("n_docs") >= min_docs).select(*LINE, "n_places"), folder, "common")
    totals = places.agg(F.count("*").alias("n"), F.percentile_approx(
        "row_id", [i / BATCHES for i in range(1, BATCHES)]).alias("bounds")).first()
    # Places of one line would all meet in one task, so the few very frequent lines go to the places instead.
    frequent = common.where(F.col("n_places") * FREQUENT > totals.n).select(*LINE, F.lit(True).alias("is_frequent"))
    marked = places.join(F.broadcast(frequent), LINE, "left")
    bounds = F.array(*map(F.lit, totals.bounds or [])).cast(f"array<{dict(places.dtypes)['row_id']}>")
    shared = stage(
        marked.where("is_frequent").unionByName(marked.where("is_frequent IS NULL").join(common, LINE, "left_semi"))
        .withColumn("batch", F.size(F.filter(bounds, lambda b: b < F.col("row_id")))), folder, "shared")
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in reversed(range(BATCHES)):
        mine = F.col("batch") == batch
        if batch == 0:
            mine = mine | F.col("batch").isNull() | (F.col("batch") < 0)
        held = shared.where(mine).groupBy(*LINE).agg(F.max("row_id").alias("holder"))
        runs.add(runs.unseen(held))
    last = runs.all()
    held = (shared.where("is_frequent").join(F.broadcast(last.join(F.broadcast(frequent), LINE, "left_semi")), LINE)
            .unionByName(shared.where("is_frequent IS NULL").join(last, LINE)))
    return (held.where(~F.col("row_id").eqNullSafe(F.col("holder")))
            .groupBy("row_id", "row_text").agg(F.sort_array(F.collect_set("place")).alias("places")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_lines, n_dropped, kept_text): each row of ``docs`` as a struct without its text, and what is left of that.

    See :func:`shared_lines` for the rule. A null or empty text is one empty
    line and stays. Null ids count as the smallest id and as one document.
    Repeated rows each lose the same lines.
    """
    places = shared_lines(docs, min_chars, min_docs, key, text).withColumnsRenamed(
        {"row_id": "drop_id", "row_text": "drop_text"})
    # The text travels once: outside of the struct.
    rows = with_row_key(docs, key, text).withColumn("doc", F.col("doc").dropFields(text))
    joined = rows.join(places, (rows["row_text"] == places["drop_text"])
                       & rows["row_id"].eqNullSafe(places["drop_id"]), "left")
    cuts = F.coalesce("places", F.array().cast("array<int>"))

    def between(lines: Column, cut: Column) -> Column:
        """The stretches of lines between the dropped places."""
        start = lambda i: F.when(i == 0, 0).otherwise(F.get(cut, i - 1) + 1)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cut)), lambda i: F.slice(
            lines, start(i) + 1, F.coalesce(F.get(cut, i), F.size(lines)) - start(i))))

    kept = F.when(F.col("places").isNull(), F.col("whole_text")).otherwise(
        let(F.split("whole_text", "\n"), lambda lines: let(cuts, lambda cut: F.array_join(between(lines, cut), "\n"))))
    n_lines = F.char_length("whole_text") - F.char_length(F.translate("whole_text", "\n", "")) + 1
    return joined.select("doc", n_lines.cast("long").alias("n_lines"),
                         F.greatest(F.size(cuts), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept_text"))
