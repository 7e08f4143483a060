"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through a segment-popcount embedding: the 64 bits are
cut into short segments and each segment is mapped to its number of set bits.
The Manhattan distance of two such vectors is never more than the number of
differing bits, so a range join on a grid of the vectors finds every close
pair, and the bits themselves decide.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import WORD_BREAKS, append_columns, spans, text_bytes, xxh64_spans
from streamtally.llm.components import connected_components
from streamtally.llm.rows import ROW_KEY, keep_one_each, with_row_key

SEED = 42
BITS = 64
MOST_GRIDS = 128
PART_FINGERPRINTS = 50_000  # fingerprints whose cells one task lists
_SPACE = 32
_LOWER = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(WORD_BREAKS, b" " * len(WORD_BREAKS))), np.uint8)
_BLOCK, _EVERY_BYTE = 255, np.uint64(0x0101010101010101)


def _words_once_spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts with one space after each word: bytes, starts and ends of words, each text's first word."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    word = data != _SPACE
    starts, ends, firsts = spans(word, bounds)
    word[ends[ends < len(data)]] = True
    moved = np.cumsum(word)[starts] - 1
    return data[word], moved, moved + (ends - starts), firsts


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are set in over half of them. No run is empty.

    Eight bits at a time are added up as the bytes of one number, in blocks too short for a byte to overflow.
    """
    blocks = -(-counts // _BLOCK)
    firsts = np.cumsum(blocks) - blocks
    inner = np.arange(blocks.sum()) - np.repeat(firsts, blocks)
    starts = np.repeat(np.cumsum(counts) - counts, blocks) + inner * _BLOCK
    result = np.zeros(len(counts), np.uint64)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _EVERY_BYTE, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums, firsts, axis=0, dtype=np.int64)
        for byte in range(8):
            result |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprints(texts: pa.Array, words: int = 4) -> np.ndarray:
    """The signed 64-bit SimHash of each text's word shingles, repeats included (0 without words)."""
    data, starts, ends, firsts = _words_once_spaced(texts)
    found = np.diff(firsts)
    filled = np.flatnonzero(found)
    result = np.zeros(len(texts), np.uint64)
    if len(filled):
        width = np.minimum(found[filled], words)
        counts = found[filled] - width + 1
        first = np.arange(counts.sum()) + np.repeat(firsts[filled] - (np.cumsum(counts) - counts), counts)
        last = first + np.repeat(width - 1, counts)
        result[filled] = _majority(xxh64_spans(data, starts[first], ends[last] - starts[first], SEED), counts)
    return result.view(np.int64)


def with_fingerprint(rows: DataFrame, words: int = 4, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long) of each whole text; a null text has the fingerprint 0, like an empty one."""
    return append_columns(rows, column, [T.StructField("fingerprint", T.LongType())],
                          lambda texts: [pa.array(fingerprints(texts, words))], keep)


@dataclass(frozen=True)
class Grid:
    """How fingerprints are laid on grids: each block of bits is one grid of segment popcounts.

    ``radii`` are the Manhattan distances searched in each block. With
    ``sum(r + 1) > distance`` at least one block of any close pair lies within
    its radius. With ``shared`` more than one, all radii are 0 and every choice of
    so many blocks is one grid: among ``distance + shared`` blocks, a close pair
    has ``shared`` without a difference. Such cells are smaller, but more.
    """

    segment: int
    radii: tuple[int, ...]
    shared: int = 1

    def blocks(self) -> list[tuple[list[tuple[int, int]], int]]:
        """The segments of each grid as (lowest bit, number of bits), and its radius."""
        segments = [(at, min(self.segment, BITS - at)) for at in range(0, BITS, self.segment)]
        cuts = np.linspace(0, len(segments), len(self.radii) + 1).astype(int)
        parts = [(segments[i:j], radius) for i, j, radius in zip(cuts, cuts[1:], self.radii)]
        return [(sum((block for block, _ in some), []), some[0][1]) for some in combinations(parts, self.shared)]

    def cost(self, fingerprints: int) -> float:
        """Expected cells looked up and pairs compared per fingerprint, were the bits random."""
        total = 0.0
        for block, radius in self.blocks():
            sides = np.ones(1)
            near = np.ones(1)
            for _, bits in block:
                odds = np.array([comb(2 * bits, bits + d) for d in range(bits + 1)]) / 4 ** bits
                odds[1:] *= 2
                sides = np.convolve(sides, [1, 2 - 2 / (bits + 1)] + [1] * (bits > 1))[:radius + 1]
                near = np.convolve(near, odds)[:radius + 1]
            total += sides.sum() + near.sum() * fingerprints / 8
        return total


def grid_for(fingerprints: int, distance: int) -> Grid:
    """The cheapest grid that finds all pairs within ``distance`` among so many fingerprints."""
    options = []
    for parts in range(1, distance + 2):
        low, extra = divmod(distance + 1 - parts, parts)
        radii = tuple(low + (k < extra) for k in range(parts))
        if max(radii) <= 2:
            options += [Grid(segment, radii) for segment in (2, 4)]
    if not options:
        raise ValueError("distances up to 14 bits are supported")
    options += [Grid(2, (0,) * (distance + shared), shared) for shared in range(2, 6) if comb(distance + shared, shared) <= MOST_GRIDS]
    return min(options, key=lambda g: g.cost(fingerprints))


def _cells(bits: Column, grid: Grid) -> tuple[Column, Column]:
    """Each fingerprint's own grid cells, and all cells within the radius of its block."""
    own, near = [], []
    width = 2 if grid.segment < 4 else 3
    for number, (block, radius) in enumerate(grid.blocks()):
        counts = [F.bit_count(F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << size) - 1))).cast("long")
                  for at, size in block]
        cell = F.lit(0).cast("long")
        for k, count in enumerate(counts):
            cell = cell + F.shiftleft(count, width * k)
        key = lambda c, n=number: c * MOST_GRIDS + n
        own.append(key(cell))
        near.append(key(cell))
        steps = [(F.lit(sign << (width * k)), F.lit(1), (count + sign).between(0, size), k, sign)
                 for k, ((_, size), count) in enumerate(zip(block, counts)) for sign in (1, -1)]
        if radius >= 1:
            near += [F.when(valid, key(cell + step)) for step, _, valid, _, _ in steps]
        if radius >= 2:
            for i, (step, _, valid, k, sign) in enumerate(steps):
                near += [F.when(valid & v, key(cell + step + s)) for s, _, v, j, _ in steps[i + 1:] if j != k]
                size, count = block[k][1], counts[k]
                if size > 1:
                    near.append(F.when((count + 2 * sign).between(0, size), key(cell + step + step)))
    return F.array(*own), F.array_compact(F.array(*near))


def _with_shared_cells(values: DataFrame, grid: Grid) -> DataFrame:
    """``(fingerprint, cell)`` for every grid of a ``Grid`` of two-bit segments without a radius.

    All popcounts of a fingerprint fit into one long, each in the place of its
    segment, so a mask picks those of a grid. Cells of different grids may get one
    hash; the bits are compared anyway.
    """
    masks = [sum(0b11 << at for at, _ in block) for block, _ in grid.blocks()]
    bits, low = F.col("fingerprint"), F.lit(0x5555555555555555)
    next_bits = F.shiftrightunsigned(bits, 1)
    both, one = bits.bitwiseAND(next_bits).bitwiseAND(low), bits.bitwiseXOR(next_bits).bitwiseAND(low)
    signed = [F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long") for mask in masks]
    return (values.select("fingerprint", F.shiftleft(both, 1).bitwiseOR(one).alias("_counts"), F.explode(F.array(*signed)).alias("_mask"))
            .select("fingerprint", F.xxhash64("_mask", F.col("_counts").bitwiseAND(F.col("_mask"))).alias("cell")))


def close_pairs(fingerprints: DataFrame, distance: int = 4, grid: Grid | None = None) -> DataFrame:
    """All pairs of distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits."""
    values = fingerprints.select("fingerprint").distinct().checkpoint()
    count = values.count()
    grid = grid or grid_for(count, distance)
    spread = values.repartition(max(8, -(-count // PART_FINGERPRINTS)))  # their short rows lie in few parts, but each has many cells
    if grid.segment == 2 and not any(grid.radii):
        homes = probes = _with_shared_cells(spread, grid)
    else:
        homes, probes = (spread.select("fingerprint", F.explode(cells).alias("cell")) for cells in _cells(F.col("fingerprint"), grid))
    homes, probes = homes.withColumnRenamed("fingerprint", "a"), probes.select(F.col("fingerprint").alias("b"), F.col("cell").alias("_cell"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Sorted, as cells outnumber the fingerprints by far: neither side may be sent whole to every machine.
    joined = homes.hint("merge").join(probes, (F.col("cell") == F.col("_cell")) & (F.col("a") < F.col("b")) & (differing <= distance))
    return joined.select("a", "b").distinct()


def groups(rows: DataFrame, key: Column, distance: int = 4) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``key`` reachable over links of close fingerprints.

    Documents with one fingerprint form one node, however many they are.
    """
    nodes = rows.groupBy("fingerprint").agg(F.min(key).alias("_least")).checkpoint()
    linked = connected_components(close_pairs(nodes, distance)).withColumnsRenamed(
        {"node": "fingerprint", "component": "_group"})
    grouped = nodes.join(linked, "fingerprint", "left").withColumn("_group", F.coalesce("_group", "fingerprint"))
    least = grouped.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return grouped.join(least, "_group").select("fingerprint", "component_id").checkpoint()


def components(rows: DataFrame, key: str, distance: int = 4) -> DataFrame:
    """Add ``component_id`` to rows that have a fingerprint."""
    return rows.join(groups(rows, F.col(key), distance), "fingerprint")


def one_of_each(rows: DataFrame, key: str = "doc_id", words: int = 4, distance: int = 4, column: str = "text") -> DataFrame:
    """One row of each component of near-duplicates: the one with the smallest ``key`` (nulls last).

    Columns stay as they are. Texts without words are near-duplicates of each other.
    """
    keyed = with_row_key(rows)
    narrow = with_fingerprint(keyed, words, column, [*dict.fromkeys([key, *ROW_KEY])]).checkpoint()
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), *ROW_KEY)
    kept = groups(narrow, order, distance).select("component_id.*").distinct()
    return keep_one_each(keyed, kept, rows.columns)
