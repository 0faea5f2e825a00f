"""Hash tree, toxicity lexicon and hard negatives against plain-Python versions, on small rows made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlake.llm import hard_negatives, merkle, toxicity

FIELDS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, lang string, n_chars bigint, text string, received bigint, path string, `order` int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def plain_manifest(rows):
    """Every hash worked out level by level, without blocks or versions."""
    leaf = lambda *values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    trees = {}
    for doc_id, lang, n_chars, text, received, *_ in rows:
        trees.setdefault(lang, []).append((doc_id, leaf(doc_id, lang, n_chars, text), leaf(doc_id, lang, received, text)))
    names = sorted(trees, key=lambda l: (l is not None, (l or "").encode()))
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    levels = [levels_above([r[1] for r in trees[n]]) for n in names]
    above = levels_above([t[-1][0] for t in levels])
    for t, name in enumerate(names):
        for i, (doc_id, own, got) in enumerate(trees[name]):
            beside = ""
            for tree, place in ((levels[t], i), (above, t)):
                for level in tree[:-1]:
                    other = level[place ^ 1] if place ^ 1 < len(level) else ""
                    got = digest(other + got if place & 1 else got + other)
                    beside += other
                    place >>= 1
            root = above[-1][0]
            yield doc_id, own, levels[t][-1][0], root, digest(beside), got, got == root


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_equals_plain_hashing(spark, monkeypatch, block_levels):
    # Small blocks make trees of many rounds out of few rows. Tasks get the values with the code.
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << block_levels)
    monkeypatch.setattr(merkle, "raise_block", local_copy(merkle.raise_block, BLOCK_LEVELS=block_levels, BLOCK=1 << block_levels))
    rng = random.Random(3)
    rows = []
    for i in range(75):
        n = rng.choice([None, 5, 60])
        rows.append((i * 3, rng.choice(["en"] * 6 + ["de", "", "é", None]), n, rng.choice([None, "", "a:1", "ü" * 40]),
                     n + 1 if n and i % 7 == 0 else n, "clash", 1))
    rows += [(500, "lone", 1, "x", 2, None, None), (None, "en", None, None, None, None, None), rows[0], rows[0]]
    got = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), FIELDS, received={"n_chars": "received"})
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_manifest(rows), key=repr)


def local_copy(function, **names):
    """``function`` with other values for some of its module's names, also where tasks run it."""
    import types
    return types.FunctionType(function.__code__, {**function.__globals__, **names, "__name__": "__main__"}, function.__name__)


def test_manifest_of_no_rows(spark):
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA), FIELDS).collect() == []


def plain_negatives(rows, positives=5, negatives=10):
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if None not in (i, l, v)
              and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            held = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
            yield from ((anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(held, 1))


def test_negatives_equal_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    centre = rng.normal(0, 0.5, (4, 37))
    rows = [(i, int(rng.integers(0, 4)), (centre[i % 4] + rng.normal(0, 0.3, 37)).tolist()) for i in range(240)]
    rows += [(i, 1, rows[3][2]) for i in range(240, 330)]  # one vector many times: ties
    rows += [(400, None, rows[0][2]), (410, 1, None), (420, 1, [None] * 37), (430, 1, [math.nan] * 37),
             (440, 1, [math.inf] * 37), (450, 2, []), (460, 2, [0.5]), (None, 1, rows[0][2]), (471, 3, rows[5][2][:20])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "vec_id bigint, label int, embedding array<double>, heap int, row_id string").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows))
    assert hard_negatives.hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
    huge = spark.createDataFrame([(0, 1, [1e300]), (1, 1, [1.0]), (2, 1, [1.0])], "vec_id int, label int, embedding array<double>")
    assert hard_negatives.hard_negatives(huge, F.lit(True)).collect() == []


def test_strassen_equals_the_direct_product():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 64, 97), (70, 130, 67), (200, 0, 90)):
        for size in (9, 1 << 26):
            a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
            assert (hard_negatives.product(a, b) == a @ b).all()


def made_up_comments(n, seed):
    """Invented comments. Toxic ones hold an insult, sometimes disguised; 'blorkish tea' is a harmless phrase."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(300)]
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 80))
        toxic = int(i % 4 == 0)
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["grolnak", "Grolnaks", "GR0LNAK"]))
            text.insert(rng.randrange(len(text)), "blorkish")
        elif i % 5 == 0:
            text.insert(rng.randrange(len(text)), "blorkish tea")
        yield " ".join(text), toxic


def test_toxicity_on_held_out_comments(spark):
    learned = toxicity.learn_lexicon(spark.createDataFrame(list(made_up_comments(1200, 1)) + [(None, 0), ("x", None), ("", 1)],
                                                           "text string, toxic int"))
    assert {"grolnak", "blorkish"} == set(learned.weights)
    assert "blorkish tea" in learned.exceptions
    new = list(made_up_comments(400, 2))
    odd = [(None, 0), ("", 0), ("   \n", 0), ("you gr0lnаk", 1), ("ｇｒｏｌｎａｋ", 1), ("gro​lnak!", 1), ("a b " * 50_000, 0)]
    rows = spark.createDataFrame([(t, y, "clash") for t, y in new + odd], "text string, toxic int, density string")
    scored = toxicity.score_toxicity(rows, learned).collect()
    assert len(scored) == len(new + odd) and all(0 <= r.toxicity <= 1 for r in scored)
    wrong = [r for r in scored if (r.toxicity >= 0.5) != r.toxic]
    assert len(wrong) <= 8 and not [r for r in wrong if r.text in [t for t, _ in odd]]


def test_toxicity_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    for known in (none, spark.createDataFrame([("fine", 0)] * 3, "text string, toxic int"),
                  spark.createDataFrame([("", 0), (None, 1)], "text string, toxic int")):
        lexicon = toxicity.learn_lexicon(known)
        assert not lexicon.weights
        scores = {r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame([("a",), (None,)], "text string"), lexicon).collect()}
        assert len(scores) == 1 and 0 < scores.pop() <= 0.5
    assert toxicity.score_toxicity(none, lexicon).collect() == []


def test_labelled_sample_is_bounded_and_joins_by_key(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (3, 0)], "doc_id int, toxic int")
    assert sorted(map(tuple, toxicity.labelled_sample(docs, labels).collect()), key=repr) == [("a", 1), (None, 0)]
    assert toxicity.labelled_sample(docs, labels, rows=1).count() == 1
