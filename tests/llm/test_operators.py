"""Each corpus operator against a plain-Python version, on small rows made up for the tests."""

import collections
import os
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F

from flowlake.llm import (bpe, components, decontaminate, html_extract, licenses, line_dedup, near_dedup, quality,
                          sharding, token_counts, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, row_id string, node int"


def made_up_documents() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, empty texts, repeated rows and ids, and columns with awkward names."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n)).capitalize()
    shared = [line(8) for _ in range(4)]
    texts = []
    for _ in range(60):
        texts.append("\n".join([rng.choice(shared), line(rng.randint(1, 60)), line(30)]))
    for i in range(40):
        near = texts[i % 7].split(" ")
        near[rng.randrange(len(near))] = f"new{i}"
        texts.append(" ".join(near))
    texts += [texts[0]] * 5 + [None, "", " \t\n ", "one two", "One  two", "x" * 50_000, "the the the " * 40]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), "clash", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], "en", None, None, None), (None, None, None, None, None, None),
                   (2, texts[9], "en", "a", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    coded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "text"), definition), definition)
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert array("I", row.token_ids).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    coder = bpe.WordBpe(definition)
    for text in ("ΑΣ it's<|endoftext|>5½ ＡÉ", "e\u0301\x1cx\xa0y", "a" * 3000):
        assert array("I", coder.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_shared_lines_stay_in_the_last_document(docs, rows, empty):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_shared_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", "kept_text")
    same(got.collect(), want)
    assert sum(w[2] for w in want) > 50
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_line_runs_are_merged(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fan_out=2)
    for start in range(0, 50, 10):
        batch = spark.range(start, start + 15).select(F.col("id").alias("line_hash"), F.col("id").alias("line_check"))
        runs.add(runs.unseen(batch))
    assert runs.all().count() == runs.all().distinct().count() == 55
    assert [len(level) for level in runs.levels] == [1, 0, 1]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 2])
def test_near_duplicates_equal_all_pairs(docs, rows, empty, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = [shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for row, g in zip(rows, group):
        ids[g].append(row[0])
    least = lambda found: min((i for i in found if i is not None), default=None)
    want = [(row[0], len(s), least(ids[g])) for row, s, g in zip(rows, sets, group)]
    same(near_dedup.near_duplicates(docs).select("row_id", "n_shingles", "component_id").collect(), want)
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("text rlike '[^ \\t\\n]'").count() == len({g for g, s in zip(group, sets) if s})
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark, tmp_path):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (101, 100)], "a bigint, b bigint"))
    roots = {r.node: r.root for r in components.components(links, str(tmp_path)).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_items_inside_documents(spark, docs, rows):
    rng = random.Random(1)
    parts = [row[1].split(" ")[5:5 + rng.randint(5, 40)] for row in rows[:20]]
    items = [(i, " ".join(part)) for i, part in enumerate(parts)] + [(50, None), (51, ""), (52, "one two"), (0, "no such words at all here")]
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    got = found.select("doc_id", F.explode("held_items").alias("h")).select("doc_id", "h.item_id").collect()
    want = [(row[0], i) for row in rows for i, text in items
            if shingles(text) and 100 * len(shingles(text) & shingles(row[1])) >= 75 * len(shingles(text))]
    same(got, want)


def test_quality_counts_and_outliers(docs, rows, empty):
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
                     len(words) < 20 or 100 * len(covered) > 30 * len(words)))
    judged = quality.judge_quality(docs)
    same(judged.select("row_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed").collect(), want)
    assert quality.judge_quality(empty).count() == 0


def test_symbol_junk_is_an_outlier(spark):
    clean = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 60)), "en", "a", None, None) for i in range(1, 81)]
    junk = [(100 + i, " ".join(f"w%%%{(i * k) % 97}###" for k in range(1, 60)), "en", "a", None, None) for i in range(8)]
    kept = quality.keep_good(spark.createDataFrame(clean + junk, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(1, 81))


def test_junk_of_a_source_that_is_two_fifths_junk(spark):
    """Made-up junk of several degrees, none of which may widen what counts as usual."""
    text = lambda i, marks: " ".join(f"word{(i * k) % 211}" + "#%" * (k % 10 < marks) for k in range(1, 60))
    rows = [(i, text(i, 0 if i <= 120 else 3 + i % 7), "en", "a", None, None) for i in range(1, 201)]
    kept = quality.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(1, 121))


def test_shards_are_even_and_keep_copies(docs, rows, empty):
    placed = sharding.assign_shards(docs, 6).collect()
    same([(r.doc_id, r.size, r.text_crc32) for r in placed],
         [(row[0], len((row[1] or "").encode()) + 16, zlib.crc32((row[1] or "").encode())) for row in rows])
    slots, shard_of = collections.defaultdict(list), collections.defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shard_of[r.text_crc32].add(r.shard)
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.assign_shards(empty, 6).count() == 0


def test_cuts_have_the_smallest_capacity(spark):
    rng = random.Random(2)
    for shards in (1, 3, 7):
        sizes = [rng.randint(5, 9) for _ in range(40)]
        cut = sharding.cut_shards(spark.createDataFrame(list(enumerate(sizes)), "text_range int, bytes bigint"), shards)
        shard = {r.text_range: r.shard for r in cut.collect()}
        assert [shard[i] for i in range(40)] == sorted(shard.values())

        def needed(capacity):
            count, fill = 1, 0
            for size in sizes:
                count, fill = (count + 1, size) if fill + size > capacity else (count, fill + size)
            return count

        least = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
        assert max(sum(s for i, s in enumerate(sizes) if shard[i] == k) for k in range(shards)) == least


def test_urls(spark):
    urls = ["http://A.example.net/en/x?y", "x.net/a", None, "https://net#z", "ftp://b.org/fr", "ftp://b.org/fr/1", "a://bad.com"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    pages = frame.select("url", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    rule = url_filter.matching_rule(F.col("host"), F.col("path"), {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"})
    same(pages.select("host", "path", rule["rule"]).collect(),
         [("a.example.net", "/en/x", "example.net/en/"), ("", "", None), ("", "", None), ("net", "", None),
          ("b.org", "/fr", None), ("b.org", "/fr/1", "org/fr/"), ("bad.com", "", None)])
    many = spark.range(20_000).select(F.concat(F.lit("h"), F.col("id") % 9_000).alias("host"))
    listed = spark.range(0, 12_000, 7).select(F.concat(F.lit("h"), "id").alias("host"))
    found = url_filter.listed_hosts(many, listed)
    assert found.where("is_listed <> (cast(substring(host, 2) AS int) % 7 = 0)").count() == 0 and found.count() == 20_000


def test_licences(spark):
    texts = ["Licensed under the Apache License, Version 2.0. All rights reserved", "cc by cc by-nc 4.0", None, "",
             "SPDX-License-Identifier: MIT", "mit der allgemeinen"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("doc.id").collect()
    assert [[(p.start, p.label) for p in r.phrases] for r in found] == [[(8, "reserved")], [(0, "cc-by"), (2, "cc-by")], [], [], [], []]
    assert [[(d.start, d.stop, d.label) for d in r.detections] for r in found] == [
        [(0, 8, "apache-2.0")], [(0, 2, "cc-by"), (2, 7, "cc-by-nc-4.0")], [], [], [(0, 4, "mit")], []]


def test_wordings_of_licences(spark):
    wordings = {
        "Licensed under MIT.": "mit", "Released under the GNU GPL.": "gpl", "Distributed under BSD": "bsd",
        "GPL version 3": "gpl-3.0", "LGPL version 3": "lgpl-3.0", "GNU AGPL version 3": "agpl-3.0", "LGPL v2.1": "lgpl-2.1",
        "the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0", "released under MPL 2.0": "mpl-2.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "http://creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0",
        "https://www.gnu.org/licenses/": None, "https://opensource.org/licenses/BSD-3-Clause": "bsd-3-clause",
        "https://opensource.org/license/mit": "mit", "https://mozilla.org/MPL/2.0/": "mpl-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining": "bsl-1.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "This software is provided 'as-is', without any express or implied warranty.": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "He went to MIT and got permission to use the lab": None,
    }
    found = licenses.find_licenses(spark.createDataFrame([(w,) for w in wordings], "text string")).collect()
    assert {r.doc.text: r.detections[0].label if r.detections else None for r in found} == wordings


def test_token_counts_equal_the_library(docs):
    import sentencepiece
    from tokenizers import Tokenizer, models

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    for row in token_counts.count_tokens(docs.where("length(text) < 9000"), pieces).collect():
        text = "▁" + row.text.replace(" ", "▁") if row.text else ""
        assert row.token_count.n_tokens == len(library.encode(text).ids)


def test_articles_of_unseen_pages(spark):
    trees, rng = html_extract.train_trees(spark), random.Random(77)
    pages = [html_extract.made_up_page(rng) for _ in range(100)]
    texts = lambda page: [t for _, t in html_extract.PageTree(page).blocks if html_extract.MARK in t]
    right = sum(html_extract.main_text(page, trees) == "\n".join(texts(page)) for page in pages)
    assert right >= 95
    frame = spark.createDataFrame([(None,), ("",), ("<p>A &amp; b<br> c",)], "html string")
    assert {r.text for r in html_extract.extract_articles(frame, trees).collect()} <= {"", "A & b c"}


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><body>{}",
    "<head><title>T</title>{}",
    "<head><title>T</head><body>{}",
    "<datalist><option value=a></datalist>{}",
    "<datalist><option>T<option>T</datalist>{}",
    "<select><optgroup><option>T<option>T</select>{}",
    "<form><select><option>T</form>{}",
    "<select><option>T<input>{}",
    "<div><button>T</div>{}",
    "<button>T<button>T</button>{}",
    "<nav><svg><path d=M0></nav>{}",
    "<svg><path d=M0>{}",
    "<div><video><source src=v></div>{}",
    "<noscript></div><p>T</noscript>{}",
    "<svg><foreignObject><p>T</p></foreignObject></svg>{}",
])
def test_hidden_elements_end_without_their_end_tags(page):
    """Made-up pages; T is what they hide."""
    blocks = html_extract.PageTree(page.format("<article><p>One<p>Two</article>")).blocks
    assert [text for _, text in blocks] == ["One", "Two"]


def test_text_ends_a_head():
    assert html_extract.PageTree("<head><title>T</title>One").blocks == [(0, "One")]


def test_leftover_pairs_of_a_crowded_band_all_meet(spark, monkeypatch):
    """Made-up texts that share some passages: each is like few others of its bands."""
    texts = [" ".join(f"w{(i * step + k) % 400}" for k in range(60)) for i in range(40) for step in (4, 9)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = [(i, group.index(g)) for i, g in enumerate(group)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    same(near_dedup.near_duplicates(docs).select("row_id", "component_id").collect(), want)
    assert 1 < len(set(group)) < len(texts)
