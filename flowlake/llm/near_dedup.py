"""Groups of near-duplicate documents: banded MinHash, odd sketches and full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.components import components
from flowlake.llm.frames import let, stage, stage_dir, with_row_key
from flowlake.llm.shingles import MinHash, distinct, mixed, shingle_hashes, texts_of

#: Two documents are linked from this share of common shingles on, in hundredths.
SIMILAR = 75
#: Bands of three samples each. Two texts at the least similarity share no band once in 180,000 pairs.
BANDS, BAND_ROWS = 22, 3
#: Samples behind a sketch, and the sketch's 64-bit words.
SKETCH_SAMPLES, SKETCH_WORDS = 512, 32
#: Sketches may say 0.11 less than the full sets, five standard deviations.
SKETCH_SLACK = 0.11

#: Texts of a band that meet as many others in one task, about.
BLOCK = 500


def band_hashes(sample: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of a sample, different in every band."""
    rows = sample.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    value = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return value.view(np.int64)


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """The parity of the samples that fall on each bit.

    A sample that two texts share flips the same bit of both sketches, so it
    vanishes in their exclusive or: what is left counts the samples that differ.
    """
    bits = mixed((np.arange(len(sample), dtype=np.uint64) << np.uint64(32)) | sample) % np.uint64(64 * SKETCH_WORDS)
    parity = (np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64)


def most_bits_apart() -> int:
    """The bits in which the sketches of linked texts may differ at most."""
    size = 64 * SKETCH_WORDS
    apart = 2 * SKETCH_SAMPLES * (1 - SIMILAR / 100 + SKETCH_SLACK)
    return int(np.ceil(size / 2 * (1 - (1 - 2 / size) ** apart)))


def sign_texts(rows: DataFrame) -> DataFrame:
    """(row_id, row_text, n_shingles, node, bands) for each row; ``node`` names the sequence of words, null for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(BANDS * BAND_ROWS)
        for batch in batches:
            counts, nodes, bands = [], [], []
            for words in texts_of(batch.column("whole_text")):
                shingles = distinct(shingle_hashes(words))
                counts.append(len(shingles))
                nodes.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
                bands.append(band_hashes(minhash.sample(shingles)) if len(words) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("row_text"), pa.array(counts, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["row_id", "row_text", "n_shingles", "node", "bands"])

    kind = dict(rows.dtypes)["row_id"]
    return rows.select("row_id", "row_text", "whole_text").mapInArrow(
        run, f"row_id {kind}, row_text bigint, n_shingles bigint, node binary, bands array<bigint>")


def sketch_texts(rows: DataFrame) -> DataFrame:
    """(node, bands, sketch, shingles) for rows (node, bands, whole_text): adds the odd sketch and the full set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(SKETCH_SAMPLES, seed=2)
        for batch in batches:
            sketches, sets = [], []
            for words in texts_of(batch.column("whole_text")):
                shingles = distinct(shingle_hashes(words))
                sets.append(shingles.view(np.int64))
                sketches.append(odd_sketch(minhash.sample(shingles)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("bands"), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(sets, pa.list_(pa.int64()))],
                names=["node", "bands", "sketch", "shingles"])

    return rows.select("node", "bands", "whole_text").mapInArrow(
        run, "node binary, bands array<bigint>, sketch array<bigint>, shingles array<bigint>")


def first_shared_band(a: str, b: str) -> Column:
    """The first band that two texts share. A pair is compared there and not again in its other bands."""
    return F.coalesce(*[F.when(F.col(a)[i] == F.col(b)[i], F.col(a)[i]) for i in range(BANDS)])


def sketches_near(a: str, b: str) -> Column:
    """Whether two sketches differ in no more bits than those of linked texts may."""
    apart = F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0]))
    for i in range(1, SKETCH_WORDS):
        apart = apart + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return apart <= most_bits_apart()


def sets_similar(a: str, b: str) -> Column:
    """Whether two full shingle sets have enough in common."""
    both = F.size(a) + F.size(b)
    return let(F.size(F.array_intersect(a, b)), lambda common: 100 * common >= SIMILAR * (both - common))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_id, row_text, n_shingles, component_id, root): the group of near-duplicates that each row is in.

    Two documents are linked if their sets of five-word shingles have
    three quarters of their union in common; ``component_id`` is the smallest
    id that links lead to, the row's own included, and ``root`` names the
    group even where ids are null.

    Copies fold into one text first. Texts that share a band of MinHash
    samples are candidates. Of each band's texts the one with most company in
    all its bands is the leader: in a large group that is a text near the
    common original, to which most others are similar. All are compared with
    it; then those outside the band's largest component are compared with all
    others of the band, each pair once. Odd sketches rule out most pairs, the
    full sets decide.

    A document without words has an empty set and is linked with none. Null
    ids take part in groups but never name one that has another id. Repeated
    rows are copies like others.
    """
    folder = stage_dir(docs.sparkSession, "near")
    rows = with_row_key(docs, key, text)
    signed = stage(sign_texts(rows), folder, "signed")
    texts = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("row_id").alias("first_id"), F.min(F.struct("row_text", "row_id")).alias("row"),
        F.first("bands").alias("bands"))
    texts = stage(texts, folder, "texts")

    members = texts.select("node", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage(members.join(crowded, "band"), folder, "shared")
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = shared.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node"))["node"].alias("leader"))

    wanted = (shared.select("node").distinct().join(texts, "node")
              .select("node", "bands", F.col("row.row_text").alias("of_text"), F.col("row.row_id").alias("of_id")))
    whole = (rows.select("row_id", "row_text", "whole_text")
             .join(wanted, (F.col("row_text") == F.col("of_text")) & F.col("row_id").eqNullSafe(F.col("of_id")))
             .select("node", "bands", "whole_text"))
    # Rows equal in id and text come out of the join once each; one of them is enough.
    sets = stage(sketch_texts(whole).dropDuplicates(["node"]), folder, "sets")
    sets_of = lambda side: sets.select(F.col("node").alias(side), F.col("bands").alias(f"bands_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}"), F.col("shingles").alias(f"set_{side}"))
    linked = lambda: sketches_near("sketch_a", "sketch_b") & sets_similar("set_a", "set_b")

    stars = (shared.join(leaders, "band").where("node <> leader")
             .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    links = stage(stars.join(sets_of("a"), "a").join(sets_of("b"), "b").where(linked()).select("a", "b"),
                  folder, "star_links")
    grouped = components(links, f"{folder}/stars")

    # The leader has been compared with all of its band, so a band of two is done.
    placed = (shared.where("size > 2").join(grouped, "node", "left")
              .select("band", "size", "node", F.coalesce("root", "node").alias("root")))
    main = (placed.groupBy("band", "size", "root").agg(F.count("*").alias("n"))
            .groupBy("band", "size").agg(F.max(F.struct("n", "root")).alias("main"))
            .where("size > main.n")
            .select("band", F.col("main.root").alias("main_root"), F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("rows"),
                    F.ceil(F.col("size") / BLOCK).alias("columns")))
    placed = stage(placed.join(main, "band"), folder, "placed")
    # The sets go with the band's texts, so that no pair has to be written before it is decided. The pairs of a
    # large band form a grid of blocks: a text goes to one row or column of it, and each pair meets in one block.
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    of_a = (placed.where("root <> main_root")
            .select("band", F.col("node").alias("a"), F.col("root").alias("root_a"), part("rows").alias("row_a"), every("columns").alias("column_a"))
            .join(sets_of("a"), "a"))
    of_b = (placed.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"), (F.col("root") == F.col("main_root")).alias("in_main"),
                          every("rows").alias("row_b"), part("columns").alias("column_b"))
            .join(sets_of("b"), "b"))
    same_block = (of_a["band"] == of_b["band"]) & (F.col("row_a") == F.col("row_b")) & (F.col("column_a") == F.col("column_b"))
    once = (F.col("in_main") | (F.col("a") < F.col("b"))) & (first_shared_band("bands_a", "bands_b") == of_a["band"])
    more = stage(of_a.join(of_b, same_block & (F.col("root_a") != F.col("root_b")) & once & linked())
                 .select("a", "b"), folder, "more_links")
    grouped = components(links.unionByName(more), f"{folder}/all")

    ids = texts.join(grouped, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = ids.join(smallest, "root").select("node", "component_id", "root")
    return (signed.join(named, "node", "left")
            .select("row_id", "row_text", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("row_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "root"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without words are in no group and stay. A row that is there twice,
    with equal id and text, stays once.
    """
    groups = near_duplicates(docs, key, text)
    # Structs sort nulls first, so the flag puts rows with an id before those without.
    first = groups.where("root IS NOT NULL").groupBy("root").agg(
        F.min(F.struct(F.col("row_id").isNull().alias("nameless"), "row_id", "row_text")).alias("row")).select("row.*")
    wordless = groups.where("root IS NULL").select(F.lit(False).alias("nameless"), "row_id", "row_text").distinct()
    kept = first.unionByName(wordless).select(F.col("row_id").alias("kept_id"), F.col("row_text").alias("kept_text"))
    rows = with_row_key(docs, key, text).select("row_id", "row_text", "doc")
    return (rows.join(kept, (F.col("row_text") == F.col("kept_text")) & F.col("row_id").eqNullSafe(F.col("kept_id")),
                      "left_semi").dropDuplicates(["row_text", "row_id"]).select("doc.*"))
