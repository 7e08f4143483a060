"""Hard negatives for training embeddings: rows of another label that are nearly as close to an anchor as its positives.

Anchors are scored against all rows, a block of anchors with a block of rows at a
time. The pairs that can matter are keyed by (anchor, descending score, id),
dealt out by anchor and sorted within partitions. One pass over the sorted keys
opens a window at each positive and gives out the negatives that follow, so the
pairs of an anchor are never held together.

A block of rows passes on no more pairs of an anchor than the result could take
from it: its best positives, and the best negatives of each window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 22  # greatest component after scaling; keeps sums over 512 dimensions exact
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 8_192
SCORED = 1 << 21  # pairs scored at once
PAIR_SCHEMA = "anchor long, score long, id long"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``(id, label, vector)`` with scaled whole components as bytes, without rows that lack a label or any component."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
            ends = np.cumsum(lengths)
            flaws = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            whole = np.clip(np.floor(SCALE * np.nan_to_num(values, posinf=0, neginf=0)), -LARGEST, LARGEST).astype("<i4").tobytes()
            sound = np.flatnonzero((flaws[ends] == flaws[ends - lengths]) & np.asarray(lists.is_valid()))
            vectors = [whole[4 * (ends[k] - lengths[k]):4 * ends[k]] for k in sound]
            kept = batch.take(pa.array(sound))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), pa.array(vectors, pa.binary())], names=["id", "label", "vector"])

    return (rows.where("id is not null and label is not null and vector is not null")
            .mapInArrow(run, "id long, label long, vector binary"))


def _matrix(vectors: Sequence[bytes]) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), "<i4").reshape(len(vectors), width // 4)


def in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows packed into blocks of at most ``most``, by label and id; each column becomes the bytes of all its values."""
    names = rows.columns

    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by([("label", "ascending"), ("id", "ascending")])
        matrix = {"vector": _matrix(table.column("vector").to_pylist())}
        if "scores" in names:
            matrix["scores"] = np.array(table.column("scores").to_pylist(), np.int64)
        packed = [matrix[n] if n in matrix else table.column(n).to_numpy() for n in names]
        return pa.RecordBatch.from_arrays([pa.array([column.tobytes()], pa.binary()) for column in packed], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, most - n)
                held, n, batch = [*held, part], n + part.num_rows, batch.slice(part.num_rows)
                if n == most:
                    yield pack(held)
                    held, n = [], 0
        if n:
            yield pack(held)

    return rows.mapInArrow(run, ", ".join(f"{n} binary" for n in names))


def _read_block(block: dict[str, bytes], side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(block[f"{side}_{c}"], np.int64) for c in ("id", "label"))
    return ids, labels, np.frombuffer(block[f"{side}_vector"], "<i4").reshape(len(ids), -1).astype(np.float64)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products, some anchors at a time, with the number of the first of them. All sums are exact."""
    width, step = min(anchors.shape[1], rows.shape[1]), max(SCORED // max(len(rows), 1), 1)
    for start in range(0, len(anchors), step):
        yield start, anchors[start:start + step, :width] @ rows[:, :width].T


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest scores in each row, of equal ones the leftmost."""
    if scores.shape[1] <= k:
        return np.nonzero(scores > -np.inf)
    bar = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > bar, (scores == bar) & (bar > -np.inf)
    return np.nonzero(above | (level & (np.cumsum(level, 1) <= k - above.sum(1, keepdims=True))))


def best_positives(block: dict[str, bytes], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` highest-scored other rows of each anchor's label in one pair of blocks."""
    anchors, own, left = _read_block(block, "anchor")
    ids, labels, right = _read_block(block, "row")
    for label in np.unique(own):
        mine = np.flatnonzero(own == label)
        low, high = np.searchsorted(labels, [label, label + 1])
        for start, scores in _scores(left[mine], right[low:high]):
            some = anchors[mine[start:start + len(scores)]]
            scores[some[:, None] == ids[None, low:high]] = -np.inf
            i, j = _best(scores, k)
            yield some[i], scores[i, j].astype(np.int64), ids[low + j]


def best_negatives(block: dict[str, bytes], k: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` highest-scored rows of other labels in each window of the anchors in one pair of blocks."""
    anchors, own, left = _read_block(block, "anchor")
    ids, labels, right = _read_block(block, "row")
    positives = np.frombuffer(block["anchor_scores"], np.int64).reshape(len(anchors), -1)
    least, most = -(-low * positives // 100), high * positives // 100
    least[positives < 0] = np.iinfo(np.int64).max  # no score lies between the bounds of a negative one, or for a missing positive
    for start, scores in _scores(left, right):
        part = slice(start, start + len(scores))
        i, j = np.nonzero((scores <= most[part].max(1)[:, None]) & (scores >= least[part].min(1)[:, None]) & (own[part, None] != labels[None]))
        found = scores[i, j].astype(np.int64)
        order = np.lexsort((ids[j], -found, i))
        i, j, found = i[order], j[order], found[order]
        firsts, taken = np.searchsorted(i, i), np.zeros(len(i), bool)
        for window in range(positives.shape[1]):
            inside = (found >= least[part][i, window]) & (found <= most[part][i, window])
            so_far = np.concatenate([[0], np.cumsum(inside)])
            taken |= inside & (so_far[1:] - so_far[firsts] <= k)
        yield anchors[part][i[taken]], found[taken], ids[j[taken]]


def scored_pairs(anchors: DataFrame, rows: DataFrame, best) -> DataFrame:
    """``(anchor, score, id)`` as ``best`` picks them from every block of anchors with every block of rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = {name: batch.column(name)[k].as_buffer() for name in batch.schema.names}
                for columns in best(block):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "score", "id"])

    sides = [frame.select(*(F.col(c).alias(f"{side}_{c}") for c in frame.columns)) for side, frame in (("anchor", anchors), ("row", rows))]
    return sides[0].crossJoin(sides[1]).mapInArrow(run, PAIR_SCHEMA)


def sorted_keys(positives: DataFrame, negatives: DataFrame) -> RDD:
    """All pairs as keys ``(anchor, -score, is_negative, id)``, an anchor's in one partition and in order."""
    pairs = positives.select("*", F.lit(0).alias("negative")).union(negatives.select("*", F.lit(1)))
    keys = pairs.rdd.map(lambda r: ((r[0], -r[1], r[3], r[2]), None))
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionAndSortWithinPartitions(partitions, lambda key: portable_hash(key[0])).keys()


def open_windows(keys: Iterable[tuple[int, int, int, int]], k: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(anchor, positive, rank, negative, positive score, negative score)`` from keys in order.

    A positive opens a window, which takes scores up to ``high`` percent of the
    positive's. It closes after ``k`` of them, or at the first under ``low`` percent.
    """
    current, windows = None, []
    for anchor, minus, negative, other in keys:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([other, -minus, 0])
            continue
        windows = [w for w in windows if w[2] < k and low * w[1] <= -100 * minus]
        for window in windows:
            if -100 * minus <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], other, window[1], -minus


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the first ``positives`` positives of every anchor.

    A negative has another label and between ``low`` and ``high`` percent of the
    positive's score, the inner product with the anchor after scaling components
    by 256 and rounding down. Higher scores come first, of equal ones the smaller
    ``key``, a whole number. Rows without a key, label or vector, or with a null
    or infinite component, take no part. Of rows with one key the one with the
    smallest label and vector counts. Shorter vectors are filled up with zeros,
    and components beyond 16,384 count as that.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("windows lie between 0 and 100 percent of the positive's score")
    spark = rows.sparkSession
    narrow = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                         F.col(f"`{vector}`").alias("vector"), is_anchor.alias("_anchor"))
    size = narrow.count()
    spread = max(-(-size // (BLOCK_ROWS // 2)), spark.sparkContext.defaultParallelism)
    kept = (whole_vectors(narrow.drop("_anchor")).repartition(spread, "id").groupBy("id")
            .agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*").checkpoint())
    blocks = in_blocks(kept, BLOCK_ROWS).checkpoint()
    anchors = kept.join(narrow.where("_anchor").select("id").distinct(), "id", "left_semi").checkpoint()
    parts = -(-anchors.count() // BLOCK_ANCHORS) or 1
    near = scored_pairs(in_blocks(anchors.repartition(parts), BLOCK_ANCHORS), blocks, partial(best_positives, k=positives))
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    chosen = near.withColumn("_place", place).where(F.col("_place") <= positives).drop("_place").checkpoint()
    scores = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("scores"))
    filled = F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("scores"))).alias("scores")
    aimed = anchors.join(scores, "id").select("id", "label", "vector", filled)
    hard = scored_pairs(in_blocks(aimed.repartition(parts), BLOCK_ANCHORS), blocks, partial(best_negatives, k=negatives, low=low, high=high))
    found = sorted_keys(chosen, hard).mapPartitions(partial(open_windows, k=negatives, low=low, high=high))
    return spark.createDataFrame(found, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
