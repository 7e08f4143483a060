"""Documents that hold passages of a benchmark, word edits included.

An item with at most k edited words, cut into k + 1 pieces, keeps one piece
unedited. So every passage within the allowed edits shares a whole piece with
its item. The pieces are looked up at every word of every document, and the
exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns, filter_rows, hash_spans, letter_table, mix, spans, text_bytes

_LETTERS = letter_table()
LEAST_WORDS = 5
LONGEST_PIECE = 8  # of a longer piece the first words do, as they are unedited too
_FILTER_BITS = 22


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits, A to Z lower-cased) of all texts, and where each text's words start."""
    data, bounds = text_bytes(texts)
    folded = _LETTERS[data]
    starts, ends, firsts = spans(folded > 0, bounds)
    return hash_spans(folded, starts, ends), firsts


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the first word of every line with a word, counted over all texts, and how many words the line has."""
    data, bounds = text_bytes(texts)
    starts, _, firsts = spans(_LETTERS[data] > 0, bounds)
    fresh = np.diff(np.searchsorted(np.flatnonzero(data == 10), starts), prepend=-1) > 0
    fresh[firsts[firsts < len(starts)]] = True
    begins = np.flatnonzero(fresh)
    return begins, np.diff(begins, append=len(starts))


def passage_edits(item: np.ndarray, words: np.ndarray) -> int:
    """The least number of word insertions, deletions and substitutions between the item and any part of ``words``."""
    row = np.zeros(len(words) + 1, np.int64)
    steps = np.arange(len(words) + 1)
    for number, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = number
        best[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


def window_keys(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``, a key of the window of that many words at every word (fewer at the end)."""
    keys = np.zeros(len(words), np.uint64)
    for length in range(1, min(longest, len(words)) + 1):
        keys = mix(keys[:len(words) - length + 1] * np.uint64(31) + words[length - 1:])
        yield keys


class PassageIndex:
    """Hash keys of the pieces of all benchmark items, in one sorted array per length."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        words, firsts = tokens(pa.array([text for _, text in items], pa.string()))
        self.edit_share = edit_share
        self.ids = [number for number, _ in items]
        self.words = [words[i:j] for i, j in zip(firsts, firsts[1:])]
        self.distinct = [frozenset(own.tolist()) for own in self.words]
        pieces: dict[int, list[tuple[int, int]]] = {}
        for number, own in enumerate(self.words):
            if len(own) >= LEAST_WORDS:
                cuts = np.linspace(0, len(own), min(self.slack(number) + 1, len(own)) + 1).astype(int).tolist()
                for start, end in zip(cuts, cuts[1:]):
                    pieces.setdefault(min(end - start, LONGEST_PIECE), []).append((number, start))
        self.short = {}
        for length, keys in enumerate(window_keys(words, LEAST_WORDS - 1), 1):
            owners = np.flatnonzero(np.diff(firsts) == length)
            if len(owners):
                order = np.argsort(keys[firsts[owners]], kind="stable")
                self.short[length] = keys[firsts[owners]][order], owners[order]
        self.tables = {}
        for length, keys in enumerate(window_keys(words, max(pieces, default=0)), 1):
            if length in pieces:
                owners, offsets = np.array(pieces[length]).T
                key = keys[firsts[owners] + offsets]
                order = np.argsort(key, kind="stable")
                present = np.zeros(1 << _FILTER_BITS, bool)
                present[key >> np.uint64(64 - _FILTER_BITS)] = True
                self.tables[length] = present, key[order], owners[order], offsets[order]

    def slack(self, number: int) -> int:
        """How many words of an item may be edited."""
        return int(self.edit_share * len(self.words[number]))

    def candidates(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, likely first word of the passage) rows."""
        found = [np.zeros((0, 3), np.int64)]
        for length, own in enumerate(window_keys(words, max(self.tables, default=0)), 1):
            if length in self.tables:
                present, keys, owners, offsets = self.tables[length]
                at = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
                low = np.searchsorted(keys, own[at])
                sizes = np.searchsorted(keys, own[at], side="right") - low
                entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                at = np.repeat(at, sizes)
                found.append(np.stack([np.searchsorted(firsts, at, side="right") - 1, owners[entry],
                                       at - offsets[entry]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def short_lines(self, texts: pa.Array, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) for every item under five words that is a line of its own."""
        if not self.short or not len(words):
            return
        begins, sizes = line_words(texts)
        for length, own in enumerate(window_keys(words, max(self.short)), 1):
            if length in self.short:
                keys, owners = self.short[length]
                at = begins[sizes == length]
                low, high = (np.searchsorted(keys, own[at], side=side) for side in ("left", "right"))
                for k in np.flatnonzero(high > low):
                    for owner in owners[low[k]:high[k]].tolist():
                        yield int(np.searchsorted(firsts, at[k], side="right")) - 1, owner

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """For each text, the items it holds with their number of edits."""
        words, firsts = tokens(texts)
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for text, number in self.short_lines(texts, words, firsts):
            found[text][number] = 0
        for text, number, start in self.candidates(words, firsts).tolist():
            item = self.words[number]
            slack = self.slack(number)
            if found[text].get(number) == 0:
                continue
            if np.array_equal(words[max(start, firsts[text]):min(start + len(item), firsts[text + 1])], item):
                found[text][number] = 0
                continue
            near = words[max(start - slack, firsts[text]):min(start + len(item) + slack, firsts[text + 1])]
            if len(self.distinct[number].difference(near.tolist())) > slack:  # each missing word takes an edit
                continue
            edits = passage_edits(item, near)
            if edits <= slack:
                found[text][number] = min(edits, found[text].get(number, edits))
        return [sorted((self.ids[number], edits) for number, edits in own.items()) for own in found]


ELEMENT = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())])
ARROW_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def passage_indexes(benchmark: DataFrame, edit_share: float = 0.2, block: int = 20_000) -> Iterator[PassageIndex]:
    """Indexes over all benchmark items (``item_id``, ``text``), each over about ``block`` of them.

    A task holds one index at a time, so the benchmark may be of any size.
    Items without an id or a word match nothing. Those under five words are
    common in other sentences, so they match only where they are a whole line.
    Repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = -(-items.count() // block) or 1
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield PassageIndex(sorted((r["item_id"], r["text"]) for r in own), edit_share)


def find_leaks(rows: DataFrame, benchmark: DataFrame, key: str, column: str = "text", **options) -> DataFrame:
    """The benchmark items that each whole text holds: ``(key, item_id, edits)``.

    An item is held if some passage differs from it in at most ``edit_share``
    of its words. Null and empty texts hold nothing.
    """
    field = T.StructField("_leaks", T.ArrayType(ELEMENT))
    found = None
    for index in passage_indexes(benchmark, **options):
        shared = rows.sparkSession.sparkContext.broadcast(index)

        def compute(texts: pa.Array, shared=shared) -> list[pa.Array]:
            return [pa.array([[{"item_id": i, "edits": e} for i, e in own] for own in shared.value.matches(texts)],
                             ARROW_LEAKS)]

        own = append_columns(rows, column, [field], compute, [key]).select(key, F.inline("_leaks"))
        found = own if found is None else found.union(own)
    return found


def without_leaks(rows: DataFrame, benchmark: DataFrame, column: str = "text", **options) -> DataFrame:
    """The rows whose text holds no benchmark item, their columns unchanged."""
    for index in passage_indexes(benchmark, **options):
        shared = rows.sparkSession.sparkContext.broadcast(index)
        rows = filter_rows(rows, column, lambda texts, shared=shared: np.array(
            [not own for own in shared.value.matches(texts)], bool))
    return rows
