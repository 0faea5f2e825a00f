"""Judging URLs by host and path rules and by a cascade of Bloom filters over listed hosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.frames import add_column, lower_ascii, stage, stage_dir, unused_name

#: Bits and hash functions for each key of a level: the first lets through 1 in 100, later ones half.
FIRST_BITS, LATER_BITS = 10, 2
#: Filter bytes that tasks hold at a time. Longer lists are cut into more segments of keys.
SEGMENT_BYTES = 64 << 20


def url_host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash sign or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path to verdict) that fits, as a struct (rule, verdict), else null.

    A rule fits its host and all subdomains if the path starts with the
    rule's. The rules are a short list that becomes part of the expression.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=len):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(slash + of_path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


class Bloom:
    """One level of a cascade over 64-bit key hashes."""

    def __init__(self, keys: int, bits_per_key: int, level: int):
        self.size = np.uint64(max(64, keys * bits_per_key))
        self.hashes = max(1, round(bits_per_key * 0.69))
        self.level = level

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key: (hashes, keys)."""
        salt = np.arange(1, self.hashes + 1, dtype=np.uint64)[:, None] + np.uint64(64 * self.level)
        mixed = (keys[None, :] ^ (salt * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ (mixed >> np.uint64(32))) % self.size

    def filled(self, parts: list[bytes]) -> Bloom:
        """With the bits of all ``parts``, which tasks have made."""
        self.bits = np.zeros((int(self.size) + 7) // 8, np.uint8)
        for part in parts:
            self.bits |= np.frombuffer(part, np.uint8)
        return self

    def has(self, keys: np.ndarray) -> np.ndarray:
        places = self.places(keys)
        return ((self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


class Cascade:
    """Exact membership for every key of the universe that it was built over.

    The first level holds the listed keys, the second the other keys that the
    first takes for listed, the third the listed keys that the second takes
    for others, and so on until a level errs no more. The first level that
    does not have a key decides.
    """

    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    def lists(self, keys: np.ndarray) -> np.ndarray:
        undecided, listed = np.ones(len(keys), bool), np.zeros(len(keys), bool)
        for number, level in enumerate(self.levels):
            held = np.zeros(len(keys), bool)
            held[undecided] = level.has(keys[undecided])
            listed[undecided & ~held] = number % 2 == 1
            undecided &= held
        listed[undecided] = len(self.levels) % 2 == 1
        return listed


def fill(keys: DataFrame, level: Bloom) -> Bloom:
    """``level`` with all ``keys``: tasks fill filters of their own, which are joined in groups, then here."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((int(level.size) + 7) // 8, np.uint8)
        for batch in batches:
            places = level.places(batch.column("key_hash").to_numpy(zero_copy_only=False).view(np.uint64)).ravel()
            np.bitwise_or.at(bits, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], ["bits"])

    return level.filled([row.bits for row in keys.coalesce(32).mapInArrow(make, "bits binary").toLocalIterator()])


def build_cascade(universe: DataFrame, folder: str) -> Cascade:
    """A cascade over ``universe``, a table of distinct (key_hash, listed)."""
    held, others = universe.where("listed"), universe.where("NOT listed")
    levels: list[Bloom] = []
    while count := held.count():
        level = fill(held, Bloom(count, LATER_BITS if levels else FIRST_BITS, len(levels)))
        levels.append(level)
        # The keys of the other side that this level wrongly has go into the next.
        mistaken = add_column(others, "held", T.BooleanType(), lambda batch, level=level: pa.array(
            level.has(batch.column("key_hash").to_numpy(zero_copy_only=False).view(np.uint64)), pa.bool_()))
        held, others = stage(mistaken.where("held").drop("held"), folder, f"level{len(levels)}"), held
    return Cascade(levels)


def listed_hosts(pages: DataFrame, listed: DataFrame, host: str = "host", output: str = "is_listed") -> DataFrame:
    """``pages`` plus ``output``: whether ``listed`` has the row's host, without joining the two.

    ``listed`` is a table of hosts. All hosts of ``pages`` are the key
    universe, so the answer is exact for each of them, nulls and empty hosts
    included, which are never listed. Tasks hold the filters of one segment of
    the keys at a time, of bounded size; more keys take more passes. Repeated
    rows get equal answers, an empty table or an empty list is no exception,
    and other columns stay whatever their names.
    """
    folder = stage_dir(pages.sparkSession, "urls")
    named = listed.where(F.col(host).isNotNull() & (F.col(host) != ""))
    keys = (pages.select(F.xxhash64(host).alias("key_hash"), F.lit(True).alias("known"), F.lit(False).alias("listed"))
            .unionByName(named.select(F.xxhash64(host).alias("key_hash"), F.lit(False).alias("known"), F.lit(True).alias("listed"))))
    universe = stage(keys.groupBy("key_hash").agg(F.max("known").alias("known"), F.max("listed").alias("listed"))
                     .where("known").drop("known"), folder, "universe")
    n_listed = universe.where("listed").count()
    segments = 1 + n_listed * (FIRST_BITS + 4) // (8 * SEGMENT_BYTES)
    hash_name = unused_name(pages, "host_hash")
    hashed = pages.drop(output).withColumn(hash_name, F.xxhash64(host))
    names = [unused_name(pages, f"{output}_in_{i}") for i in range(segments)]
    for i, name in enumerate(names):
        mine = universe.where(F.pmod("key_hash", F.lit(segments)) == i)
        cascade = build_cascade(mine, f"{folder}/segment{i}")
        hashed = add_column(hashed, name, T.BooleanType(), lambda batch, c=cascade: pa.array(
            c.lists(batch.column(hash_name).to_numpy(zero_copy_only=False).view(np.uint64)), pa.bool_()))
    of_segment = F.element_at(F.array(*names), (F.pmod(hash_name, F.lit(segments)) + 1).cast("int"))
    return hashed.withColumn(output, of_segment).drop(hash_name, *names)
