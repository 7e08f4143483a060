"""Draws documents whose words resemble those of a target text collection.

Every run of one or two words is a feature and falls into a bucket by its CRC-32.
Buckets that are more frequent in the target than among the documents have a
positive gain, and a document's weight is the mean gain of its features. Weights
with seeded Gumbel noise give a random draw in proportion to their exponentials.

Frequent features are looked up: words in a table of their CRC states, from which
the CRC of a pair can be continued, and pairs in a table of their buckets. All
others are hashed as they come. Both ways give the same bucket, so the tables
change the time taken and never a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns, slices

FREQUENT = 1 << 16  # features in the lookup tables
COUNTED = 4 * FREQUENT  # features a task counts one by one before it adds rare ones to their buckets
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, with A to Z lower-cased."""
    return text.translate(_FOLD).split()


class _States(dict):
    """CRC-32 of frequent words; that of any other word is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass(frozen=True)
class Vocabulary:
    """Maps words, and pairs of neighbours if ``longest`` is 2, to buckets."""

    buckets: int = 10_000
    longest: int = 1
    words: Mapping[bytes, int] = field(default_factory=_States)
    pairs: Mapping[tuple[bytes, bytes], int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.longest not in (1, 2):
            raise ValueError("features are runs of one word, or of one and two")

    def of(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every feature of a text."""
        states = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if self.longest == 1 or len(words) < 2:
            return states % self.buckets
        pairs = [self.pairs.get(pair, -1) for pair in zip(words, words[1:])]
        for k, bucket in enumerate(pairs):
            if bucket < 0:
                pairs[k] = crc32(b" " + words[k + 1], int(states[k])) % self.buckets
        return np.concatenate([states % self.buckets, np.array(pairs, np.int64)])


def _features(words: list[bytes], longest: int) -> list[bytes]:
    return words if longest == 1 else [*words, *map(b" ".join, zip(words, words[1:]))]


def bucket_totals(rows: DataFrame, column: str, plain: Vocabulary) -> tuple[np.ndarray, Vocabulary]:
    """How many features of all texts fall into each bucket, and the vocabulary with its most frequent ones.

    Each task counts features one by one while they are few, and adds the rare
    ones to the total of their bucket. Nothing is left out of the totals.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rest = Counter(), np.zeros(plain.buckets, np.int64)

        def set_aside() -> Counter:
            common = Counter(dict(counts.most_common(FREQUENT)))
            for feature, n in (counts - common).items():
                rest[crc32(feature) % plain.buckets] += n
            return common

        for part in slices(batches, column):
            for text in part.column(column).cast(pa.binary()).to_pylist():
                counts.update(_features(words_of(text or b""), plain.longest))
            if len(counts) > COUNTED:
                counts = set_aside()
        counts = set_aside()
        left = np.flatnonzero(rest)
        features = [*counts, *[None] * len(left)]
        buckets = [*(crc32(f) % plain.buckets for f in counts), *left.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), pa.array(buckets, pa.int64()),
                                          pa.array([*counts.values(), *rest[left].tolist()], pa.int64())],
                                         names=["feature", "bucket", "n"])

    counted = rows.select(column).mapInArrow(run, "feature binary, bucket long, n long").checkpoint()
    totals = np.zeros(plain.buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket
        totals[bucket] = n
    common = (counted.where("feature is not null").groupBy("feature").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n")).limit(FREQUENT).collect())
    found = [bytes(row["feature"]) for row in common]
    pairs = {tuple(f.split(b" ")): crc32(f) % plain.buckets for f in found if b" " in f}
    return totals, Vocabulary(plain.buckets, plain.longest, _States((f, crc32(f)) for f in found if b" " not in f), pairs)


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's frequency in the target over that in the documents, one added to all counts."""
    own, aimed = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * own / ((float(s) + 1) * aimed)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def with_weights(rows: DataFrame, target: DataFrame, column: str = "text", target_column: str = "text",
                 buckets: int = 10_000, longest: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` to all rows; null and empty texts have the weight 0."""
    plain = Vocabulary(buckets, longest)
    own, vocabulary = bucket_totals(rows, column, plain)
    gain = gains(own, bucket_totals(target, target_column, plain)[0])

    def compute(texts: pa.Array) -> list[pa.Array]:
        n_words, n_features, weights = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            found = vocabulary.of(words)
            n_words.append(len(words))
            n_features.append(len(found))
            weights.append(int(gain[found].sum()) // len(found) if len(found) else 0)
        return [pa.array(values, pa.int64()) for values in (n_words, n_features, weights)]

    fields = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return append_columns(rows, column, fields, compute, keep)


def draw(weighted: DataFrame, key: str = "doc_id", percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank`` to weighted rows: the place in the draw, from 1, null if not drawn.

    ``percent`` of the rows with ``least_words`` words are drawn, the highest
    scores first and of equal ones the smallest ``key`` (nulls last). The noise
    depends on ``seed`` and key alone. Rows with one key are drawn each for itself.

    A score's rows are ranked behind all rows of higher scores. There are never
    more scores than weights and noise can take (under 200,000), so the table
    of them is small however many rows there are.
    """
    columns = [F.col(f"`{c}`") for c in weighted.columns if c.lower() not in ("score", "rank")]
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    scored = weighted.select(*columns, (F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))).cast("long").alias("score"),
                             (F.col("n_words") >= least_words).alias("_eligible")).checkpoint()
    scores = scored.where("_eligible").groupBy(F.col("score").alias("_score")).count()
    drawn = (scores.agg(F.sum("count")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scores.select("_score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_higher")).where(F.col("_higher") < drawn)
    placed = scored.join(F.broadcast(places), F.col("_eligible") & (F.col("score") == F.col("_score")), "left")
    own = F.row_number().over(Window.partitionBy("score", "_eligible").orderBy(F.col(key).asc_nulls_last()))
    rank = F.col("_higher") + own
    return placed.select(*columns, "score", F.when(rank <= drawn, rank).cast("long").alias("rank"))


def resample(rows: DataFrame, target: DataFrame, key: str = "doc_id", column: str = "text", percent: int = 10, **features) -> DataFrame:
    """The rows drawn for their likeness to ``target``, with all their columns and no others."""
    keyed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row"), F.col(f"`{key}`").alias("_key"), F.col(f"`{column}`").alias("_text"))
    weighted = with_weights(keyed, target, "_text", keep=["_row", "_key"], **features)
    return draw(weighted, "_key", percent).where("rank is not null").select("_row.*")
