"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import stage, stage_dir

#: Anchors that one pass over the table serves. Their vectors are all that is sent to every task.
BLOCK_ANCHORS = 4096
#: Sides of the tiles that a task multiplies.
TILE_ANCHORS, TILE_ROWS = 512, 4096
#: Sides up to which a tile is multiplied directly.
LEAF = 32
#: Below every score and above every id.
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's seven half-size products.

    Odd sides are padded with zeros. All sums are sums of integers. Small
    tiles are multiplied as doubles where these hold every sum exactly, as
    numpy has no fast product for integers.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        largest = [int(max(m.max(initial=0), -m.min(initial=0))) for m in (a, b)]
        if inner * largest[0] * largest[1] < 1 << 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def best_places(scores: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``size`` highest allowed scores of each row; the earlier column wins a tie."""
    width = scores.shape[1]
    full = np.flatnonzero(allowed.sum(axis=1) > size)
    if len(full):
        # One integer orders by score, then column; the size-th largest of a row is its limit.
        order = np.where(allowed[full], scores[full] * width + (width - 1 - np.arange(width)), NO_SCORE)
        limit = np.partition(order, width - size, axis=1)[:, width - size]
        allowed[full] &= order >= limit[:, None]
    return np.nonzero(allowed)


class Heaps:
    """Bounded heaps side by side: the ``size`` best (score, id) offered to each, the best first."""

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), NO_SCORE)
        self.ids = np.full((count, size), NO_ID)

    def offer(self, heaps: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge entries into ``heaps``, one heap number for each entry."""
        if not len(heaps):
            return
        size = self.scores.shape[1]
        touched = np.unique(heaps)
        heaps = np.concatenate([np.repeat(touched, size), heaps])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~scores, heaps))
        heaps, scores, ids = heaps[order], scores[order], ids[order]
        place = np.arange(len(heaps)) - np.searchsorted(heaps, heaps)
        kept = place < size
        self.scores[heaps[kept], place[kept]] = scores[kept]
        self.ids[heaps[kept], place[kept]] = ids[kept]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(heap, score, id) of all that is held."""
        heap, place = np.nonzero(self.ids != NO_ID)
        return heap, self.scores[heap, place], self.ids[heap, place]


class Tiles:
    """A stream of Arrow batches of usable rows, as (ids, labels, vectors) of bounded size, by ascending id."""

    def __init__(self, batches: Iterator[pa.RecordBatch], width: int):
        self.batches, self.width = batches, width

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in self.batches:
            for start in range(0, len(batch), TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                vectors = matrix(part.column(2), self.width)
                order = np.argsort(ids, kind="stable")
                yield ids[order], labels[order], vectors[order]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    held = np.zeros((len(column), width), np.int64)
    held[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return held


def usable_rows(table: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(row_id, row_label, vector, is_anchor): rows with an id, a label and finite components, as integers."""
    parts = F.col(vector)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale))
    return (table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & parts.isNotNull() & finite)
            .select(F.col(key).cast("long").alias("row_id"), F.col(label).cast("long").alias("row_label"),
                    whole.alias("vector"), "is_anchor"))


def hard_negatives(table: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    A row's score is its inner product with the anchor, over components
    rounded down after multiplying by ``scale``. An anchor's positives are the
    ``positives`` best other rows of its label. A negative scores between
    ``low`` and ``high`` percent of its positive; the best ``negatives`` are
    returned as (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Higher scores come first, then smaller ids.

    Anchors are taken in blocks of :data:`BLOCK_ANCHORS`. For each block every
    task multiplies its own rows with the block, tile by tile, and keeps
    bounded heaps; only what these hold is shuffled and merged. So no row of
    the table moves, and each block's result is written before the next.

    Rows without id, label or vector, or with a null or infinite component,
    take no part, and neither do rows with a component so large that a score
    could leave 64 bits. Shorter vectors count as ending in zeros. Of anchors
    with one id, the first by label and vector counts; as positives and
    negatives, repeated rows count as often as they occur. An empty table, or
    one without anchors, gives no rows. Other columns are ignored.
    """
    spark = table.sparkSession
    folder = stage_dir(spark, "negatives")
    marked = table.withColumn("is_anchor", F.coalesce(anchors, F.lit(False)))
    rows = stage(usable_rows(marked, key, label, vector, scale), folder, "rows")
    width = rows.agg(F.max(F.size("vector")).alias("width")).first().width or 0
    # So many times its square, times 100 for the percentages and a tile's width, still fits in 64 bits.
    limit = isqrt((1 << 62) // (max(width, 1) * max(100, TILE_ROWS)))
    rows = rows.where(F.forall("vector", lambda x: F.abs(x) <= limit))
    chosen = rows.where("is_anchor").groupBy("row_id").agg(F.min(F.struct("row_label", "vector")).alias("row"))
    waiting = stage(chosen.select("row_id", "row.*"), folder, "anchors").toLocalIterator()
    found, number = f"{folder}/found", 0
    while block := list(islice(waiting, BLOCK_ANCHORS)):
        mined = mine_block(rows.drop("is_anchor"), block, width, positives, negatives, low, high)
        mined.write.parquet(f"{found}/block={number}")
        number += 1
    columns = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
               "positive_score bigint, negative_score bigint")
    if not number:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{found}/block=*")


def mine_block(rows: DataFrame, block: list, width: int, positives: int, negatives: int,
               low: int, high: int) -> DataFrame:
    """The negatives of one block of anchors, in two passes: the positives set the windows of the negatives."""
    spark = rows.sparkSession
    vectors = np.zeros((len(block), width), np.int64)
    for i, row in enumerate(block):
        vectors[i, :len(row.vector)] = row.vector
    ids, labels = (np.array([row[i] for row in block], np.int64) for i in (0, 1))
    shared = spark.sparkContext.broadcast((ids, labels, vectors))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchor_vectors = shared.value
        heaps = Heaps(len(anchor_ids), positives)
        for row_ids, row_labels, row_vectors in Tiles(batches, width):
            for name in np.intersect1d(row_labels, anchor_labels):
                of_label, mine = np.flatnonzero(row_labels == name), np.flatnonzero(anchor_labels == name)
                for start in range(0, len(mine), TILE_ANCHORS):
                    some = mine[start:start + TILE_ANCHORS]
                    scores = product(anchor_vectors[some], row_vectors[of_label].T)
                    allowed = (anchor_ids[some][:, None] != row_ids[of_label]) & (scores >= heaps.scores[some, -1:])
                    i, j = best_places(scores, allowed, positives)
                    heaps.offer(some[i], scores[i, j], row_ids[of_label[j]])
        yield as_batch(*heaps.entries())

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchor_vectors = shared.value
        least, most, used = windows.value
        heaps = Heaps(used.size, negatives)
        for row_ids, row_labels, row_vectors in Tiles(batches, width):
            for start in range(0, len(anchor_ids), TILE_ANCHORS):
                part = slice(start, start + TILE_ANCHORS)
                scores = product(anchor_vectors[part], row_vectors.T)
                others = anchor_labels[part][:, None] != row_labels
                for slot in range(positives):
                    numbers = np.arange(len(anchor_ids))[part] * positives + slot
                    floor = np.maximum(least[part, slot], heaps.scores[numbers, -1])
                    allowed = (others & used[part, slot][:, None] & (scores >= floor[:, None])
                               & (scores <= most[part, slot][:, None]))
                    i, j = best_places(scores, allowed, negatives)
                    heaps.offer(numbers[i], scores[i, j], row_ids[j])
        yield as_batch(*heaps.entries())

    # At most ``positives`` rows an anchor come back, to set the windows.
    known = merged(rows.mapInArrow(find_positives, "heap bigint, score bigint, id bigint"), positives).toPandas()
    score, positive, used = (np.zeros((len(block), positives), t) for t in (np.int64, np.int64, bool))
    at = known.heap.to_numpy(np.int64), known["rank"].to_numpy(np.int64) - 1
    score[at], positive[at], used[at] = known.score, known.id, True
    windows = spark.sparkContext.broadcast((-((-low * score) // 100), (high * score) // 100, used))
    best = merged(rows.mapInArrow(find_negatives, "heap bigint, score bigint, id bigint"), negatives)
    heap = np.flatnonzero(used.ravel())
    names = spark.createDataFrame(pa.table({
        "heap": heap, "anchor_id": np.repeat(ids, positives)[heap], "positive_id": positive.ravel()[heap],
        "positive_score": score.ravel()[heap]})) if len(heap) else spark.createDataFrame(
            [], "heap bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    # At most BLOCK_ANCHORS * positives rows.
    return best.join(F.broadcast(names), "heap").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def merged(entries: DataFrame, size: int) -> DataFrame:
    """The heaps of all tasks as one: each task sends at most ``size`` entries a heap."""
    order = Window.partitionBy("heap").orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def as_batch(heap: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(heap), pa.array(score), pa.array(row_id)], ["heap", "score", "id"])
