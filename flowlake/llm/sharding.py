"""Splitting a corpus into shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import stage, stage_dir, text_or_empty

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Ranges of the text hash that shards are cut from: the atomic groups. Their
#: number bounds what one task sees, at any corpus size; 65,536 ranges keep 40
#: shards within a thousandth of each other.
TEXT_RANGES = 1 << 16
#: Parts of each shard that are numbered side by side.
LANES = 256

# Groups of at least an even share of what is left get a shard of their own, the largest first.
_ALONE = """
aggregate(
  slice(sort_array(transform(text_groups, g -> struct(g.bytes, g.text_range)), false), 1, {shards}),
  struct(0 AS n, {shards} AS shards, total AS bytes),
  (s, g) -> if(s.n + s.shards = {shards} AND s.shards > 1 AND g.bytes * s.shards > s.bytes,
               struct(s.n + 1 AS n, s.shards - 1 AS shards, s.bytes - g.bytes AS bytes),
               struct(s.n AS n, s.shards AS shards, s.bytes AS bytes)),
  s -> s.n)
"""

# The smallest capacity with which filling shard after shard needs no more than there are.
_CAPACITY = """
aggregate(
  sequence(1, 64),
  struct(greatest(largest, CAST(ceil(rest_total / open_shards) AS bigint)) AS low,
         largest + CAST(ceil(rest_total / open_shards) AS bigint) AS high),
  (b, i) -> if(b.low >= b.high, b,
    if(aggregate(rest, struct(1 AS n, 0L AS fill),
                 (s, g) -> if(s.fill + g.bytes > (b.low + b.high) div 2,
                              struct(s.n + 1 AS n, g.bytes AS fill),
                              struct(s.n AS n, s.fill + g.bytes AS fill)),
                 s -> s.n <= open_shards),
       struct(b.low AS low, (b.low + b.high) div 2 AS high),
       struct((b.low + b.high) div 2 + 1 AS low, b.high AS high))),
  b -> b.high)
"""

# Filling from the end gives the earliest place of each cut: from there on, the rest still fits.
_EARLIEST = """
aggregate(
  reverse(rest),
  struct(size(rest) AS place, 0L AS fill, CAST(array() AS array<int>) AS cuts),
  (s, g) -> if(s.fill + g.bytes > capacity,
               struct(s.place - 1 AS place, g.bytes AS fill, array_prepend(s.cuts, s.place) AS cuts),
               struct(s.place - 1 AS place, s.fill + g.bytes AS fill, s.cuts AS cuts)),
  s -> concat(array_repeat(0, open_shards - 1 - size(s.cuts)), s.cuts))
"""

# A shard ends where the capacity asks for it, or at its even share of the bytes.
_CUTS = """
aggregate(
  rest,
  struct(0 AS place, 0L AS fill, 0L AS before, CAST(array() AS array<int>) AS cuts),
  (s, g) -> if(s.place > 0 AND size(s.cuts) < open_shards - 1 AND (
                 s.fill + g.bytes > capacity
                 OR (s.place >= earliest[size(s.cuts)]
                     AND (2 * s.before + g.bytes) * open_shards > 2 * rest_total * (size(s.cuts) + 1))),
               struct(s.place + 1 AS place, g.bytes AS fill, s.before + g.bytes AS before,
                      array_append(s.cuts, s.place) AS cuts),
               struct(s.place + 1 AS place, s.fill + g.bytes AS fill, s.before + g.bytes AS before,
                      s.cuts AS cuts)),
  s -> s.cuts)
"""


def cut_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Contiguous shards over ordered groups, the largest as small as can be: (text_range, shard).

    ``groups`` has one row (text_range, bytes) for each atomic group, at most
    :data:`TEXT_RANGES` in all. A binary search finds the smallest capacity
    with which greedy filling needs no more than ``shards`` shards; the cuts
    keep to it and lie as near to even shares as they can. A group larger than
    an even share would leave the shards after it short, so it gets its own.
    """
    folder = stage_dir(groups.sparkSession, "cuts")
    plan = groups.agg(F.array_sort(F.collect_list(F.struct("text_range", "bytes"))).alias("text_groups"),
                      F.sum("bytes").alias("total")).where("total IS NOT NULL")
    steps = [
        {"n_alone": _ALONE.format(shards=int(shards))},
        {"alone": "transform(slice(sort_array(transform(text_groups, g -> struct(g.bytes, g.text_range)), false),"
                  " 1, n_alone), g -> g.text_range)"},
        {"rest": "filter(text_groups, g -> NOT array_contains(alone, g.text_range))",
         "open_shards": f"{int(shards)} - n_alone"},
        {"rest_total": "aggregate(rest, 0L, (s, g) -> s + g.bytes)",
         "largest": "coalesce(array_max(transform(rest, g -> g.bytes)), 0L)"},
        {"capacity": _CAPACITY},
        {"earliest": _EARLIEST},
        {"cuts": _CUTS},
    ]
    for i, step in enumerate(steps):
        # One row each. Written, because the optimizer would else work out a step again for every element of the next.
        plan = stage(plan.withColumns({name: F.expr(sql) for name, sql in step.items()}), folder, f"step{i}")
    own = plan.select(F.posexplode("alone").alias("shard", "text_range")).select("text_range", "shard")
    bounds = "transform(sequence(0, size(cuts)), i -> struct(i + n_alone AS shard, " \
             "if(i = 0, 0, cuts[i - 1]) AS start, if(i = size(cuts), size(rest), cuts[i]) AS stop))"
    shared = (plan.select("rest", F.explode(F.expr(bounds)).alias("s"))
              .select(F.explode(F.expr("slice(rest, s.start + 1, s.stop - s.start)")).alias("g"), "s.shard")
              .select("g.text_range", "shard"))
    return own.unionByName(shared)


def assign_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards, numbered from 0: (``key``, size, text_crc32, shard, slot).

    ``size`` is the UTF-8 bytes of the text plus :data:`ROW_BYTES`. Rows with
    equal texts share a shard, so a group of copies larger than an even share
    makes its shard as large. ``slot`` numbers a shard's rows without gaps;
    parts of a shard are counted first and numbered side by side, so neither a
    large shard nor a group of copies ends up in one task.

    A null text counts as empty; null and repeated keys are rows like others.
    With fewer groups than shards some shards stay empty; an empty table gives
    no rows.
    """
    folder = stage_dir(docs.sparkSession, "shards")
    whole = text_or_empty(text)
    sized = stage(docs.select(
        F.col(key).alias("row_key"),
        (F.octet_length(whole) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(whole), F.lit(TEXT_RANGES)).cast("int").alias("text_range"),
        F.pmod(F.xxhash64(key, F.lit("lane")), F.lit(LANES)).cast("int").alias("lane")), folder, "sized")
    groups = sized.groupBy("text_range").agg(F.sum("size").alias("bytes"))
    # At most TEXT_RANGES rows of two integers: half a megabyte.
    placed = sized.join(F.broadcast(stage(cut_shards(groups, shards), folder, "ranges")), "text_range")
    in_order = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (placed.groupBy("shard", "lane").count()
             .select("shard", "lane", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("first_slot")))
    # At most LANES rows a shard.
    numbered = placed.join(F.broadcast(lanes), ["shard", "lane"])
    within = Window.partitionBy("shard", "lane").orderBy("row_key", "text_crc32", "size")
    return numbered.select(
        F.col("row_key").alias(key), "size", "text_crc32", "shard",
        (F.col("first_slot") + F.row_number().over(within) - 1).cast("long").alias("slot"))
