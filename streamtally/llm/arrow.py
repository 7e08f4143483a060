"""Text columns as numpy arrays inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

WORD_BREAKS = b"\x20\x09\x0a\x0b\x0c\x0d"


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``.

    Numpy work needs several arrays per byte of text, so this bounds the
    memory of a task. A longer text stands alone and is never cut.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def append_columns(rows: DataFrame, column: str, fields: Sequence[T.StructField],
                   compute: Callable[[pa.Array], Sequence[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from the text in ``column``, batch by batch.

    ``keep`` names the input columns to return (default: all). An input column
    with the name of a new one is replaced. No shuffle, no row is dropped.
    """
    new = {f.name.lower() for f in fields}
    names = [n for n in (rows.columns if keep is None else keep) if n.lower() not in new]
    schema = T.StructType([*(rows.schema[n] for n in names), *fields])
    source = rows.select(*dict.fromkeys([*names, column]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *compute(part.column(column))],
                                             names=schema.names)

    return source.mapInArrow(run, schema)


def filter_rows(rows: DataFrame, column: str, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Keep the rows whose text in ``column`` is accepted; columns stay as they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield part.filter(pa.array(accept(part.column(column)), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends (nulls are empty)."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size + SLICE_BYTES, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans get equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


_XXH64 = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]
_LONE_SPANS = 16  # so few spans of one length are hashed one by one


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def xxh64_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """The XXH64 of each byte span. Spans of one length are hashed together."""
    one, two, three, four, five = _XXH64
    windows = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    mixed = lambda lanes: _rotated(lanes * two, 31) * one
    result = np.empty(len(starts), np.uint64)
    order = np.argsort(lengths.astype(np.uint16) if len(lengths) and lengths.max() < 1 << 16 else lengths, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        at, length, done = starts[own], int(lengths[own[0]]), 0
        if len(own) < _LONE_SPANS:
            result[own] = [xxhash.xxh64_intdigest(data[k:k + length], seed) for k in at.tolist()]
            continue
        base = np.full(len(own), seed, np.uint64)
        if length >= 32:
            lanes = [base + one + two, base + two, base, base - one]
            for done in range(32, length + 1, 32):
                lanes = [_rotated(lane + windows[at + (done - 32 + 8 * k)] * two, 31) * one for k, lane in enumerate(lanes)]
            hashes = sum(_rotated(lane, bits) for lane, bits in zip(lanes[1:], (7, 12, 18))) + _rotated(lanes[0], 1)
            for lane in lanes:
                hashes = (hashes ^ mixed(lane)) * one + four
        else:
            hashes = base + five
        hashes += np.uint64(length)
        for done in range(done + 8, length + 1, 8):
            hashes = _rotated(hashes ^ mixed(windows[at + (done - 8)]), 27) * one + four
        if length > done:
            rest = windows[at + done]
            if length - done >= 4:
                hashes = _rotated(hashes ^ (rest & np.uint64(0xFFFFFFFF)) * one, 23) * two + three
                rest, done = rest >> np.uint64(32), done + 4
            for k in range(length - done):
                hashes = _rotated(hashes ^ (rest >> np.uint64(8 * k) & np.uint64(0xFF)) * five, 11) * one
        hashes = (hashes ^ hashes >> np.uint64(33)) * two
        hashes = (hashes ^ hashes >> np.uint64(29)) * three
        result[own] = hashes ^ hashes >> np.uint64(32)
    return result


def letter_table() -> np.ndarray:
    """Bytes of letters and digits, lower-cased (A to Z only); all other bytes are 0, bytes of longer code points stay."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 128 else b
    return table


def spans(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes, cut at text boundaries: starts, ends, and the first run of each text (one more at the end)."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    fresh = np.empty(len(mask), bool)
    fresh[0], fresh[1:] = True, ~mask[:-1]
    inner = bounds[bounds < len(mask)]
    fresh[inner] = True
    starts = np.flatnonzero(mask & fresh)
    last = np.empty(len(mask), bool)
    last[-1], last[:-1] = True, fresh[1:] | ~mask[1:]
    ends = np.flatnonzero(mask & last) + 1
    return starts, ends, np.searchsorted(starts, bounds)
