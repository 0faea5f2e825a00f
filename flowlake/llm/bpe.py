"""Byte-pair encoding of whole texts, and decoding.

Reads the JSON files of the public ``tokenizers`` format for lower-casing,
word-end vocabularies: NFC, white space and lower-case normalization, a split
into words, bytes as symbols, merges by rank, ``</w>`` at the end of a word.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.frames import add_column, unused_name

#: Words, and stretches without white space, whose encoding a task keeps.
CACHED_WORDS, CACHED_CHUNKS = 200_000, 60_000
#: A queue entry is a merge's rank, then the place of its left symbol in so many bits.
PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1
SPACE = regex.compile(r"\p{White_Space}+")
CONTROLS = regex.compile("[\x1c-\x1f]")


class Remembered(dict):
    """Computes a missing value and keeps it; holds twice ``bound`` entries at most.

    At the bound the entries become the old half, from which those still in use come back.
    """

    def __init__(self, compute: Callable[[str], bytes], bound: int):
        super().__init__()
        self.compute, self.bound, self.old = compute, bound, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.bound:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encodes and decodes with one vocabulary; made from the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        end = model["end_of_word_suffix"]
        self.inner = [vocab[s] for s in byte_symbols()]
        self.final = [vocab[s + end] for s in byte_symbols()]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merged)}
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.by_word = Remembered(self.encode_word, CACHED_WORDS)
        self.by_chunk = Remembered(self.encode_chunk, CACHED_CHUNKS)

    def merge(self, word: str) -> list[int]:
        """The symbols of one word after all merges.

        The symbols form a doubly linked list, and a priority queue holds the
        possible merges by rank, then place, each packed into one integer. An
        entry whose two symbols have changed since it was queued is stale and
        skipped. So a word of n bytes takes n log n steps, however long it is.
        """
        data = word.encode("utf-8")
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        size = len(symbols)
        if size == 1:
            return symbols
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank_of, merged = self.ranks.get, self.merged
        queue = [rank << PLACE_BITS | i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:])))
                 if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & PLACE_MASK
            left, right, both = merged[entry >> PLACE_BITS]
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue
            symbols[i], symbols[j] = both, -1
            after[i] = j = after[j]
            if j < size:
                before[j] = i
                if (rank := rank_of((both, symbols[j]))) is not None:
                    heappush(queue, rank << PLACE_BITS | i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], both))) is not None:
                heappush(queue, rank << PLACE_BITS | h)
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> bytes:
        ids = self.merge(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a normalized text without white space."""
        return b"".join(map(self.by_word.__getitem__, self.words.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = []
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                out.append(struct.pack("<I", self.special[part]))
                continue
            # Lower-casing goes character by character: a capital sigma at the end of a word is no exception.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word spans white space. str.split() also cuts at four control characters that are none.
            chunks = SPACE.split(plain) if CONTROLS.search(plain) else plain.split()
            out.extend(map(self.by_chunk.__getitem__, chunks))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of packed ``ids``, one space between two; special tokens included."""
        numbers = array("I", ids)
        return " ".join(map(self.strings.__getitem__, numbers))


def encode_texts(docs: DataFrame, definition: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` plus ``output``: the ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``definition`` is the content of the vocabulary's JSON file; tasks get it
    with the code, so only the caller needs the file. A null text counts as
    empty and gives no ids. Rows are independent: repeated rows give equal
    results, an empty table an empty one, and other columns pass through.
    """
    coder = Lazy(definition)

    def run(batch: pa.RecordBatch) -> pa.Array:
        encode = coder.get().encode
        return pa.array((encode(t.as_py() or "") for t in batch.column(text)), pa.binary())

    return add_column(docs, output, T.BinaryType(), run)


def decode_ids(encoded: DataFrame, definition: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``encoded`` plus ``output``: the text that packed ``ids`` stand for; null ids give an empty text."""
    coder = Lazy(definition)

    def run(batch: pa.RecordBatch) -> pa.Array:
        decode = coder.get().decode
        return pa.array((decode(i.as_py() or b"") for i in batch.column(ids)), pa.string())

    return add_column(encoded, output, T.StringType(), run)


def code_texts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` and ``decoded``: both directions in one pass.

    Equal to :func:`encode_texts` and :func:`decode_ids` one after the other,
    but each task holds the vocabulary once and no text travels twice.
    """
    coder = Lazy(definition)

    def run(batch: pa.RecordBatch) -> pa.Array:
        both = coder.get()
        ids = [both.encode(t.as_py() or "") for t in batch.column(text)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(both.decode, ids), pa.string())],
                                          ["token_ids", "decoded"])

    kind = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    rest = docs.drop("token_ids", "decoded")
    name = unused_name(rest, "coded")
    return add_column(rest, name, kind, run).withColumns({c: F.col(name)[c] for c in kind.names}).drop(name)


class Lazy:
    """Builds the tables of a vocabulary once in each task, not on the driver."""

    def __init__(self, definition: str):
        self.definition = definition
        self.coder: WordBpe | None = None

    def get(self) -> WordBpe:
        if self.coder is None:
            self.coder = WordBpe(self.definition)
        return self.coder
