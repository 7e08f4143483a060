"""Mixing sources to target weights by balanced sampling (the cube method).

Every document gets an inclusion probability from its source's target. The
probabilities move through the null space of the balancing constraints, so the
number of words and of documents stay as expected, until each is 0 or 1. At
most two documents of a block are left undecided; they form the blocks of the
next, much smaller phase, and the last few are landed by the nearest total.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import WORD_BREAKS, append_columns, spans, text_bytes
from streamtally.llm.rows import ROW_KEY, with_row_key

EPSILON = 1e-9
BLOCK_ROWS = 2_000
_IN_WORD = ~np.isin(np.arange(256), list(WORD_BREAKS))


def with_word_count(rows: DataFrame, column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``size``, the number of words (runs of characters other than ASCII white space); 0 for null."""
    def count(texts: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        return [pa.array(np.diff(spans(_IN_WORD[data], bounds)[2]), pa.int64())]

    return append_columns(rows, column, [T.StructField("size", T.LongType())], count, keep)


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order (null last) take ``weights`` in turn and divide ``share``
    of all words. None takes over ``most`` times its own words; what it leaves
    is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), [s for s in order if sizes[s]], dict.fromkeys(order, 0.0)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def fly(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The flight phase over one block, for the totals of sizes and of documents.

    Three undecided documents at a time move along the one direction that keeps
    both totals, to whichever end comes first; all but two at most end at 0 or 1.
    """
    out = chances.tolist()
    size = sizes.tolist()
    flips = np.random.default_rng(len(out)).random(len(out) + 1).tolist()
    held: list[int] = []
    for number, chance in enumerate(out):
        if not EPSILON < chance < 1 - EPSILON:
            out[number] = float(round(chance))
            continue
        held.append(number)
        if len(held) < 3:
            continue
        i, j, k = held
        way = (size[k] - size[j], size[i] - size[k], size[j] - size[i])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        ahead = min(((1 - out[n]) / w if w > 0 else -out[n] / w) for n, w in zip(held, way) if w)
        back = min((out[n] / w if w > 0 else (out[n] - 1) / w) for n, w in zip(held, way) if w)
        step = ahead if flips[number] * (ahead + back) < back else -back
        for n, w in zip(held, way):
            out[n] += step * w
        held = [n for n in held if EPSILON < out[n] < 1 - EPSILON]
        for n in (i, j, k):
            if n not in held:
                out[n] = float(round(out[n]))
    return np.array(out)


def land(chances: np.ndarray, sizes: np.ndarray, open_to_end: int = 10) -> np.ndarray:
    """Decide a last block: the flight over all but a few documents, then the best of all choices for the rest."""
    cut = max(0, len(chances) - open_to_end)
    chances = np.concatenate([fly(chances[:cut], sizes[:cut]), chances[cut:]])
    left = np.flatnonzero((chances > EPSILON) & (chances < 1 - EPSILON))
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    words = np.abs(choices @ sizes[left] - chances[left] @ sizes[left]) / max(sizes.mean(), 1)
    documents = np.abs(choices.sum(1) - chances[left].sum())
    chances[left] = choices[np.argmin(words + 0.02 * documents)]
    return np.round(chances)


def balanced_sample(units: DataFrame, rows: dict, block: int = BLOCK_ROWS) -> DataFrame:
    """Turn ``chance`` into 0 or 1 for rows of ``(source, order, size, chance)``, balanced within each source.

    ``rows`` holds the number of rows by source. Blocks are cut by the hash
    ``order``, so a source that holds most rows is spread over many tasks.
    """
    schema = units.schema

    def phase(decide):
        def run(table: pa.Table) -> pa.Table:
            table = table.select(schema.names).sort_by([("order", "ascending"), ("size", "ascending")])
            chances = decide(table["chance"].to_numpy(), table["size"].to_numpy().astype(float))
            return table.set_column(schema.names.index("chance"), "chance", pa.array(chances))
        return run

    done, most = None, max(rows.values(), default=0)
    parts = {source: max(1, -(-count // block)) for source, count in rows.items()}
    while True:
        last = most <= block
        if last:
            number = F.lit(0)
        else:
            table = units.sparkSession.createDataFrame(list(parts.items()), schema["source"].simpleString() + ", parts int")
            units = units.join(F.broadcast(table), units["source"].eqNullSafe(table["source"])).drop(table["source"])
            number = F.pmod("order", "parts")
        decided = (units.withColumn("_block", number).groupBy("source", "_block")
                   .applyInArrow(phase(land if last else fly), schema))
        if last:
            return decided if done is None else done.union(decided)
        decided = decided.checkpoint()
        settled = decided.where("chance = 0 or chance = 1")
        done = settled if done is None else done.union(settled)
        units = decided.where("chance > 0 and chance < 1")
        parts = {source: max(1, -(-2 * count // block)) for source, count in parts.items()}
        most = 2 * max(-(-most // block), 1)


def copies(rows: DataFrame, key: Sequence[str], source: str = "source", weights: Sequence[float] = (3, 1, 2),
           share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: ``copies`` (long), with ``source_size`` and ``target``.

    ``rows`` needs the column ``size``. A document is taken as often as its
    source's target asks, rounded down or up; which ones are rounded up is the
    balanced sample. Rows equal in ``key``, source and size are decided alike
    in any order, and reruns agree. Null is a source of its own.
    """
    spark = rows.sparkSession
    totals = rows.groupBy(source).agg(F.sum("size"), F.count("*")).collect()
    sizes = {s: int(total) for s, total, _ in totals}
    targets = source_targets(sizes, weights, share, most)
    rates = [(s, sizes[s], float(targets[s]), targets[s] / sizes[s] if sizes[s] else 0.0) for s in sizes]
    table = spark.createDataFrame(rates, "_source string, source_size long, target double, _rate double")
    rated = rows.join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor(F.col("_rate") + EPSILON)
    units = rated.select(*key, F.col(source).alias("source"), F.xxhash64(F.lit(7), *key).alias("order"), "size",
                         "source_size", "target", whole.alias("whole"),
                         F.greatest(F.col("_rate") - whole, F.lit(0.0)).alias("chance"))
    chosen = balanced_sample(units, {s: count for s, _, count in totals})
    return chosen.select(*key, F.col("source").alias(source), "size", "source_size", "target",
                         (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def mix(documents: DataFrame, column: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, the columns unchanged.

    Rows that are equal in every column are taken as one document with one
    decision for all, so none can exceed ``most`` times its size.
    """
    keyed = with_row_key(documents)
    sized = with_word_count(keyed, column, [*ROW_KEY, source])
    single = sized.groupBy(*ROW_KEY, source).agg(F.sum("size").alias("size")).checkpoint()
    chosen = copies(single, ROW_KEY, source, **options).where("copies > 0").select(*ROW_KEY, F.col("copies").alias("_copies"))
    taken = keyed.join(chosen, ROW_KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(*(F.col(f"`{c}`") for c in documents.columns))
