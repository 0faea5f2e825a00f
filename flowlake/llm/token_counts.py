"""Counting the tokens of a unigram tokenizer without making them."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flowlake.llm.bpe import Remembered
from flowlake.llm.frames import add_column

#: The mark that stands for a space in the vocabulary.
SPACE_MARK = "▁"
#: How much worse than the worst piece a character is that no piece covers.
UNKNOWN_PENALTY = 10.0
#: Words whose count a task keeps.
CACHED_WORDS = 300_000


class UnigramCounter:
    """Scores and counts the best segmentation of a text into pieces (text, score).

    No piece has a space mark behind another character, so every word, with
    the mark before it, is cut by itself.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        self.matches = ahocorasick.Automaton()
        scores: dict[str, float] = {}
        for piece, score in pieces:
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError(f"the piece {piece!r} spans words")
            scores.setdefault(piece, score)
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.words = Remembered(self.count_word, CACHED_WORDS)

    def count_word(self, word: str) -> tuple[int, float]:
        """(tokens, score) of the best way to cut ``word``.

        The automaton lists the pieces that end at each place, the longest
        first. A later one must be better, not just as good, to be taken: of
        equal ways the one whose last piece starts first wins. Characters that
        no piece covers are one token in a row, or one for each byte.
        """
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        single = [False] * n
        for last, (length, score) in self.matches.iter(word):
            ends[last + 1].append((length, score))
            if length == 1:
                single[last] = True
        best, count, was_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            top = None
            for length, score in sorted(ends[end], reverse=True):
                total = best[end - length] + score
                if top is None or total > top:
                    top, count[end], was_unknown[end] = total, count[end - length] + 1, False
            if not single[end - 1]:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    tokens = len(word[end - 1].encode("utf-8")) if self.byte_fallback else not was_unknown[end - 1]
                    top, count[end], was_unknown[end] = total, count[end - 1] + int(tokens), True
            best[end] = top
        return count[n], best[n]

    def count(self, text: str) -> tuple[int, float]:
        """(tokens, score) of a whole text; every space is a mark, and one stands before the text."""
        if not text:
            return 0, 0.0
        # Marks in a row go together, with the word after them. A mark in the text is one, too.
        tokens, score, marks = 0, 0.0, SPACE_MARK
        words = self.words
        for word in text.replace(SPACE_MARK, " ").split(" "):
            if word:
                n, s = words[marks + word]
                tokens, score, marks = tokens + n, score + s, SPACE_MARK
            else:
                marks += SPACE_MARK
        if len(marks) > 1:
            n, s = words[marks[1:]]
            tokens, score = tokens + n, score + s
        return tokens, score


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = True,
                 text: str = "text", output: str = "token_count") -> DataFrame:
    """``docs`` plus ``output``, a struct (n_tokens, score) for each whole text.

    ``pieces`` is the vocabulary with its log-probabilities. The counts are
    those of the ``tokenizers`` library's unigram model over the same pieces.
    A null or empty text has no tokens. Rows are independent of each other.
    """
    made: list[UnigramCounter] = []

    def run(batch: pa.RecordBatch) -> pa.Array:
        if not made:
            made.append(UnigramCounter(pieces, byte_fallback))
        counts = [made[0].count(t.as_py() or "") for t in batch.column(text)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in counts], pa.int64()),
                                           pa.array([s for _, s in counts], pa.float64())], ["n_tokens", "score"])

    return add_column(docs, output, T.StructType([T.StructField("n_tokens", T.LongType()),
                                                  T.StructField("score", T.DoubleType())]), run)
