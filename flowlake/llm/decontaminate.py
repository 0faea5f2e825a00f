"""Finding short test items inside long documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.frames import add_column, stage, stage_dir, text_or_empty, unused_name
from flowlake.llm.shingles import MinHash, distinct, shingle_hashes, texts_of

#: A document holds an item from this share of the item's shingles on, in hundredths.
HELD = 75
#: MinHash samples of each window. A window is at most four times as long as the items it is searched
#: for, so an item that is just held goes unnoticed once in 200,000 times.
SAMPLES = 64
#: Characters of items that tasks hold at a time; more items take more passes over the documents.
ITEM_CHARS = 8_000_000
#: Shingles whose samples are worked out at a time, a multiple of every window's step up to it.
BLOCK = 1 << 12
_SALT = np.random.default_rng(4).integers(0, 1 << 32, SAMPLES, np.uint32)


class SizeClass:
    """The items of more than ``step / 2`` and up to ``step`` shingles, found by any of their samples."""

    def __init__(self, step: int, numbers: list[int], samples: list[np.ndarray]):
        self.step = step
        table = np.stack(samples)
        keys = sample_keys(table, np.arange(SAMPLES)).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.numbers = keys[order], np.repeat(numbers, SAMPLES)[order]
        self.shift = np.uint32(max(0, 32 - max(16, int(len(keys) * 32).bit_length())))
        self.filter = np.zeros(1 << (32 - int(self.shift)), bool)
        self.filter[self.slots(table)] = True

    def slots(self, samples: np.ndarray) -> np.ndarray:
        """Where the filter marks each sample; others may share the slot."""
        return ((samples ^ _SALT) * np.uint32(0x9E3779B1)) >> self.shift

    def found(self, windows: np.ndarray) -> set[int]:
        """The items that share a sample with one of the windows."""
        places = np.flatnonzero(self.filter[self.slots(windows)])
        keys = sample_keys(windows.ravel()[places], places % SAMPLES)
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        return {int(n) for i in np.flatnonzero(first < last) for n in self.numbers[first[i]:last[i]]}


def sample_keys(samples: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """A 64-bit key for each sample, different for equal values in different orders."""
    return samples.astype(np.uint64) | (orders.astype(np.uint64) << np.uint64(32))


class Items:
    """Test items by size, with their full shingle sets."""

    def __init__(self, texts: list[str | None]):
        self.minhash = MinHash(SAMPLES, seed=3)
        self.sets = [distinct(shingle_hashes(words)) for words in texts_of(pa.array(texts, pa.string()))]
        by_step: dict[int, list[int]] = {}
        for number, shingles in enumerate(self.sets):
            if len(shingles):
                by_step.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(number)
        self.classes = [SizeClass(step, numbers, [self.minhash.sample(self.sets[n]) for n in numbers])
                        for step, numbers in sorted(by_step.items())]

    def steps(self, shingles: np.ndarray) -> Iterator[tuple[SizeClass, np.ndarray]]:
        """Each size class with the samples of the document's windows for it.

        Windows are two steps long and start at every step, so one of them has
        any passage of up to a step whole. Longer steps come from shorter ones.
        """
        step = min(self.classes[0].step, BLOCK)
        parts = [self.minhash.part_samples(shingles[i:i + BLOCK], step) for i in range(0, len(shingles), BLOCK)]
        least = np.concatenate(parts)
        for size in self.classes:
            while step < size.step:
                if len(least) % 2:
                    least = np.concatenate([least, least[-1:]])
                least = np.minimum(least[::2], least[1::2])
                step *= 2
            yield size, np.minimum(least[:-1], least[1:]) if len(least) > 1 else least

    def held_by(self, words: np.ndarray) -> list[tuple[int, int]]:
        """(item, shared shingles) for each item that a document holds."""
        shingles = shingle_hashes(words)
        if not len(shingles) or not self.classes:
            return []
        candidates = set().union(*(size.found(windows) for size, windows in self.steps(shingles)))
        if not candidates:
            return []
        whole, held = distinct(shingles), []
        for number in sorted(candidates):
            item = self.sets[number]
            place = np.minimum(np.searchsorted(whole, item), len(whole) - 1)
            common = int((whole[place] == item).sum())
            if 100 * common >= HELD * len(item):
                held.append((number, common))
        return held


def find_items(docs: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text",
               text: str = "text", output: str = "held_items") -> DataFrame:
    """``docs`` plus ``output``: the items that each text holds, as structs (item_id, share).

    A text holds an item if it has three quarters of the item's distinct
    five-word shingles. MinHash samples of windows, sized for the items
    searched for, give the candidates; the full sets decide. No row leaves its
    task. Items go to the tasks in blocks of bounded size; with more than one
    block, each pass is written before the next block is read.

    Null and empty texts hold nothing, and null or empty items are never held.
    An item of fewer than five words is held only by a text of just these
    words. Repeated items are all named. A column called ``output`` is replaced.
    """
    listed = items.select(F.col(item_key).cast("string").alias("item"), text_or_empty(item_text).alias("item_text"))
    chars = listed.agg(F.sum(F.char_length("item_text"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS
    found = T.ArrayType(T.StructType([T.StructField("item_id", T.StringType()), T.StructField("share", T.DoubleType())]))
    names = [unused_name(docs, f"{output}_of_block_{i}") for i in range(blocks)]
    result = docs.drop(output)
    folder = stage_dir(docs.sparkSession, "items") if blocks > 1 else None
    for i, name in enumerate(names):
        block = listed.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks)) == i).collect()
        result = add_column(result, name, found, Search([r.item for r in block], [r.item_text for r in block], text))
        if folder:
            result = stage(result, folder, f"block{i}")
    kind = items.schema[item_key].dataType
    held = F.transform(F.concat(*names), lambda h: F.struct(h["item_id"].cast(kind).alias("item_id"), h["share"].alias("share")))
    return result.withColumn(output, held).drop(*names)


class Search:
    """Looks a block of items up in each Arrow batch; the index is built once in each task."""

    def __init__(self, ids: list[str | None], texts: list[str], column: str):
        self.ids, self.texts, self.column = ids, texts, column
        self.items: Items | None = None

    def __call__(self, batch: pa.RecordBatch) -> pa.Array:
        if self.items is None:
            self.items = Items(self.texts)
        sets = self.items.sets
        return pa.array(
            [[{"item_id": self.ids[n], "share": common / len(sets[n])} for n, common in self.items.held_by(words)]
             for words in texts_of(batch.column(self.column))],
            pa.list_(pa.struct([("item_id", pa.string()), ("share", pa.float64())])))
