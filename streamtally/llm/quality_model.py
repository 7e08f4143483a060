"""A quality classifier: a factorisation machine over words and the structure of a text.

Every pair of features interacts through a low-rank product. The sum over all
pairs is half the square of the summed factors less the sum of their squares,
so scoring takes one pass over a text's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns, hash_spans, spans, text_bytes

WORD_BUCKETS = 1 << 14
LEVELS = 16


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_BREAK, _SYMBOL = _is(b" \t\n\x0b\f\r"), _is(b"#*$%&|<>{}[]=+~^\\@")
_CAPITAL, _DIGIT, _LINE = _is(bytes(range(65, 91))), _is(bytes(range(48, 58))), _is(b"\n")
_MARK = _is(b".,;:!?")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word, where each text's words start, and one bucket per text for each statistic.

    The statistics are the shares of symbols, capitals, digits and punctuation,
    repeated words, mean word length, words per line, and the text's length.
    """
    data, bounds = text_bytes(texts)
    starts, ends, firsts = spans(~_BREAK[data], bounds)
    keys = hash_spans(data, starts, ends)
    words, size = np.diff(firsts), np.diff(bounds)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), words)
    sorted_ = np.sort((keys >> np.uint64(24)) | (owner << np.uint64(40)))
    fresh = sorted_[np.concatenate([[True], sorted_[1:] != sorted_[:-1]])] if len(sorted_) else sorted_
    distinct = np.bincount((fresh >> np.uint64(40)).astype(np.int64), minlength=len(texts))

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return np.diff(sums[bounds]) / np.maximum(size, 1)

    level = lambda value, scale: np.clip(np.ceil(value * scale), 0, LEVELS - 1).astype(np.int64)
    levels = [level(share(_SYMBOL), 40), level(share(_CAPITAL), 20), level(share(_DIGIT), 30), level(share(_MARK), 40),
              level(1 - distinct / np.maximum(words, 1), 15), level(size / np.maximum(words, 1), 1),
              level(np.log2(1 + words * (1 - share(_LINE)) / (1 + share(_LINE) * size)), 1), level(np.log2(1 + size), 0.75)]
    structure = np.stack([WORD_BUCKETS + number * LEVELS + own for number, own in enumerate(levels)], 1)
    return (keys % np.uint64(WORD_BUCKETS)).astype(np.int64), firsts, structure


BUCKETS = WORD_BUCKETS + 8 * LEVELS


@dataclass
class FactorisationMachine:
    """A weight and a short vector per bucket. A text's words share a total weight of 1, its statistics have 1 each."""

    start: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, words: np.ndarray, firsts: np.ndarray, structure: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        table = np.concatenate([self.weights[:, None], self.factors], 1)
        value = 1 / np.maximum(np.diff(firsts), 1)[:, None]
        some = firsts[:-1] < firsts[1:]
        sums, squares = np.zeros((len(some), table.shape[1])), np.zeros(len(some))
        if len(words):
            sums[some] = np.add.reduceat(table[words], firsts[:-1][some], axis=0)
            squares[some] = np.add.reduceat((self.factors ** 2).sum(1)[words], firsts[:-1][some])
        sums = sums * value + table[structure].sum(1)
        squares = squares * value[:, 0] ** 2 + (self.factors[structure] ** 2).sum((1, 2))
        return 1 / (1 + np.exp(-(self.start + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, rounds: int = 8,
          batch: int = 128, rate: float = 0.1) -> FactorisationMachine:
    """Fit by AdaGrad on ``(word buckets, structure buckets)`` of each text; both labels weigh the same in all."""
    rng = np.random.default_rng(5)
    model = FactorisationMachine(0.0, np.zeros(BUCKETS), rng.normal(0, 0.02, (BUCKETS, rank)))
    past_w, past_v, past_0 = np.full(BUCKETS, 1e-6), np.full((BUCKETS, rank), 1e-6), 1e-6
    ones = max(labels.sum(), 1)
    weight = np.where(labels > 0, len(labels) / (2 * ones), len(labels) / (2 * max(len(labels) - ones, 1)))
    for _ in range(rounds if len(texts) else 0):
        for own in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            words = np.concatenate([texts[k][0] for k in own])
            firsts = np.concatenate([[0], np.cumsum([len(texts[k][0]) for k in own])])
            structure = np.stack([texts[k][1] for k in own])
            error = weight[own] * (model.score(words, firsts, structure) - labels[own]) / len(own)
            ids = np.concatenate([words, structure.ravel()])
            owner = np.concatenate([np.repeat(np.arange(len(own)), np.diff(firsts)), np.repeat(np.arange(len(own)), structure.shape[1])])
            value = np.concatenate([np.repeat(1 / np.maximum(np.diff(firsts), 1), np.diff(firsts)), np.ones(structure.size)])
            moved = error[owner] * value
            step_w = np.bincount(ids, moved, BUCKETS)
            step_v = np.empty_like(model.factors)
            for f in range(rank):
                part = model.factors[ids, f] * value
                step_v[:, f] = np.bincount(ids, moved * (np.bincount(owner, part, len(own))[owner] - part), BUCKETS)
            past_w, past_v, past_0 = past_w + step_w ** 2, past_v + step_v ** 2, past_0 + error.sum() ** 2
            model.weights -= rate * step_w / np.sqrt(past_w)
            model.factors -= rate * step_v / np.sqrt(past_v)
            model.start -= rate * error.sum() / np.sqrt(past_0)
    return model


def fit(labelled: DataFrame, label: str, key: str, column: str = "text", most_rows: int = 8_000) -> FactorisationMachine:
    """Fit on about ``most_rows`` of the labelled rows, chosen by a hash of ``key``.

    Rows without a label are left out; a null text is an empty one. With one
    label only, or none, every text scores near the labels given or 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull())
    total = max(rows.count(), 1)
    sample = rows.where(F.pmod(F.xxhash64(F.lit(9), key), F.lit(total)) < most_rows)

    def compute(texts: pa.Array) -> list[pa.Array]:
        words, firsts, structure = features(texts)
        return [pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(words, pa.int32())),
                pa.array(list(structure), pa.list_(pa.int32()))]

    lists = T.ArrayType(T.IntegerType())
    found = append_columns(sample, column, [T.StructField("_words", lists), T.StructField("_structure", lists)],
                           compute, [label, key]).orderBy(key).toArrow()
    texts = [(np.asarray(w.values), np.asarray(s.values)) for w, s in zip(found["_words"], found["_structure"])]
    return train(texts, found[label].to_numpy().astype(float))


def with_quality(rows: DataFrame, model: FactorisationMachine, column: str = "text", keep: list[str] | None = None,
                 name: str = "score") -> DataFrame:
    """Add the probability of label 1 for each whole text, null and empty ones included."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return append_columns(rows, column, [T.StructField(name, T.DoubleType())],
                          lambda texts: [pa.array(shared.value.score(*features(texts)))], keep)
