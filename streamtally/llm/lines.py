"""Fuzzy repeated lines across documents, of which one is kept.

Lines that are equal are one node. The others are compared through MinHash
signatures of their character shingles, cut into bands; lines that share a band
are candidates, their exact Jaccard similarity decides, and each connected
component keeps its first line.

A large group of near copies shares its bands. Its lines are first compared with
one of them, and after that only lines that are not yet connected. Short sketches
of the lines, which never overrate a difference, rule most of those pairs out
before any text is moved, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import mix, slices, text_bytes
from streamtally.llm.components import connected_components
from streamtally.llm.rows import ROW_KEY, with_row_key

SHINGLE = 8
BANDS, BAND_ROWS = 10, 5
SKETCH = [f"_sketch_{k}" for k in range(32)]  # 64 bits each
CELL_LINES = 1024  # a larger group is compared in cells of so many lines by as many
CACHED_BYTES = 1 << 20
_EMPTY = np.uint32((1 << 32) - 1)


def byte_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts, each read as a 64-bit number, and how many each text has. Texts must not be empty."""
    data, bounds = text_bytes(texts)
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    windows = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(SHINGLE, np.uint8)]), strides=(1,))
    firsts = np.cumsum(counts) - counts
    shingles = windows[np.arange(counts.sum()) + np.repeat(bounds[:-1] - firsts, counts)]
    short = np.flatnonzero(lengths < SHINGLE)
    shingles[firsts[short]] &= (np.uint64(1) << (lengths[short] * 8).astype(np.uint64)) - np.uint64(1)
    return shingles, counts


def signatures(texts: pa.Array, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """MinHash signatures of the texts' byte shingles, one row per text.

    Each shingle is hashed once and falls into one of ``size`` bins, which keep
    their least hash; an empty bin takes the value of another, chosen alike for
    all texts. A text under one shingle long is one as a whole.
    """
    shingles, counts = byte_shingles(texts)
    hashes = mix(shingles)
    bins = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(np.int64)
    bins += np.repeat(np.arange(len(texts)) * size, counts)
    flat = np.full(len(texts) * size, _EMPTY)
    np.minimum.at(flat, bins, hashes.astype(np.uint32))
    table = flat.reshape(len(texts), size)
    filled = table.astype(np.uint64)
    rows, columns = np.nonzero(table == _EMPTY)
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(np.arange(size, dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(size)).astype(np.int64)
        value = table[rows, source[columns]]
        found = value != _EMPTY
        filled[rows[found], columns[found]] = value[found] + np.uint64(attempt << 32)
        rows, columns = rows[~found], columns[~found]
    return filled


def with_bands(lines: DataFrame) -> DataFrame:
    """Replace ``text`` by ``bands``, an array of band keys; a line that the same task has met before may get null."""
    schema = T.StructType([*(f for f in lines.schema if f.name != "text"), T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            ids, first = np.unique(part.column("line").to_numpy(), return_index=True)
            first = np.sort(first[[k not in seen for k in ids.tolist()]])
            if len(seen) > 1 << 18:
                seen.clear()
            seen.update(ids.tolist())
            keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(first), 1))
            if len(first):
                table = signatures(part.column("text").take(pa.array(first)))
                for row in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(31) + table[:, row::BAND_ROWS])
            fresh = np.zeros(part.num_rows, bool)
            fresh[first] = True
            ends = np.concatenate([[0], np.cumsum(fresh) * BANDS]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)), mask=pa.array(~fresh))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), bands], names=schema.names)

    return lines.mapInArrow(run, schema)


def shared_bands(bands: DataFrame) -> DataFrame:
    """The ``(band, line)`` rows whose band another line has too, each once."""
    same = Window.partitionBy("band")
    return (bands.withColumns({"_low": F.min("line").over(same), "_high": F.max("line").over(same)})
            .where("_low < _high").select("band", "line").distinct())


def possible(lines: DataFrame) -> tuple[int, np.ndarray]:
    """A bitmap of the given line hashes: the number of bits it is addressed by, and its bytes.

    It has 16 bits or more for each line, up to 64 MB in all. Other lines may
    seem to be in it, the more the fuller it is; a join has to follow.
    """
    width = min(max(lines.count() * 16, 1 << 15).bit_length(), 29)
    place = F.col("line").bitwiseAND(F.lit((1 << width) - 1)) + 1
    parts = lines.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << width) // 8, np.uint8)
    for part, bits in parts:
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return width, found


def with_possible(texts: DataFrame, width: int, found: np.ndarray) -> DataFrame:
    """The rows whose ``line`` may be in a bitmap."""
    sent = texts.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("line").to_numpy() & ((1 << width) - 1)
            yield batch.filter(pa.array((sent.value[place >> 3] >> (place & 7) & 1).astype(bool)))

    return texts.mapInArrow(run, texts.schema)


def similar(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b, text_a, text_b)`` whose shingle sets have at least this Jaccard similarity."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, np.ndarray] = {}
        cached = 0

        def shingles(text: bytes) -> np.ndarray:
            nonlocal cached
            if text not in cache:
                if cached > CACHED_BYTES:
                    cache.clear()
                    cached = 0
                cache[text] = np.unique(np.ndarray(len(text) - SHINGLE + 1, "<u8", text, strides=(1,)))
                cached += len(text)
            return cache[text]

        def alike(a: bytes, b: bytes) -> bool:
            if min(len(a), len(b)) < SHINGLE:  # such a text is one shingle, which no other text has
                return a == b or least <= 0
            one, two = shingles(a), shingles(b)
            both = len(np.intersect1d(one, two, assume_unique=True))
            return both >= least * (len(one) + len(two) - both)

        for batch in batches:
            keep = [alike(a, b) for a, b in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, pairs.select("a", "b").schema)


def with_sketches(texts: DataFrame) -> DataFrame:
    """``(line, shingles, _sketch_0, ...)``: the number of distinct shingles of each text, and a sketch of them.

    Every shingle flips one bit of the sketch, so two sketches never differ in
    more bits than the texts do in shingles.
    """
    fields = [texts.schema["line"], T.StructField("shingles", T.LongType()), *(T.StructField(c, T.LongType()) for c in SKETCH)]
    schema = T.StructType(fields)
    bits = 64 * len(SKETCH)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            if not part.num_rows:
                continue
            shingles, counts = byte_shingles(part.column("text"))
            sizes, flips = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, bits), np.uint8)
            for row, own in enumerate(np.split(shingles, np.cumsum(counts)[:-1])):
                distinct = np.unique(own)
                sizes[row] = len(distinct)
                flips[row] = np.bincount((mix(distinct) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
            words = np.packbits(flips, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("line"), pa.array(sizes), *(pa.array(np.ascontiguousarray(w)) for w in words.T)], names=schema.names)

    return texts.select("line", "text").mapInArrow(run, schema)


def _pair(one: Column, two: Column) -> list[Column]:
    return [F.least(one, two).alias("a"), F.greatest(one, two).alias("b")]


def close_pairs(members: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` of lines in one band but not in one group, without those that their sketches rule out.

    ``members`` holds ``(band, line, group, n)``, with ``n`` the lines of the
    band. The pairs of a large band are dealt over cells of a grid.
    """
    blocks = F.ceil(F.col("n") / CELL_LINES).cast("int")
    own = F.pmod(F.xxhash64("line"), blocks).cast("int")
    placed = members.join(sketches, "line").withColumns({"_own": own, "_all": F.sequence(F.lit(0), blocks - 1)})
    one = placed.withColumns({"_row": F.col("_own"), "_column": F.explode("_all")}).drop("n", "_own", "_all").alias("one")
    two = placed.withColumns({"_column": F.col("_own"), "_row": F.explode("_all")}).drop("n", "_own", "_all").alias("two")
    same_cell = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in ("band", "_row", "_column")]
    differing = sum((F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}"))) for c in SKETCH), F.lit(0))
    most = (F.col("one.shingles") + F.col("two.shingles")) * ((1 - least) / (1 + least)) + 1e-6
    near = [F.col("one.group") < F.col("two.group"), differing <= most]
    return one.join(two, [*same_cell, *near]).select(*_pair(F.col("one.line"), F.col("two.line"))).distinct()


def line_groups(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``(line, group)`` of all lines that are connected to another by similar pairs within bands.

    ``members`` holds ``(band, line)``, ``texts`` the text of each line. In every
    turn all lines of a band are compared with one of them. When few pairs of
    unconnected lines are left, or a turn connects few more lines, all pairs of
    unconnected lines are compared.
    """
    def compare(pairs: DataFrame) -> DataFrame:
        side = lambda name: texts.select(F.col("line").alias(name), F.col("text").alias(f"text_{name}"))
        return similar(pairs.join(side("a"), "a").join(side("b"), "b"), least)

    groups, turn, found = None, 0, None
    unconnected = members.withColumn("group", F.col("line"))
    while True:
        sizes = unconnected.groupBy("band", "group").agg(F.count("*").alias("n"))
        bands = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inner")).where("n * n > inner")
        lines, pairs = bands.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("inner")) / 2), F.lit(0))).first()
        last = pairs <= 4 * lines or (found is not None and 10 * found < lines)
        if last:
            near = close_pairs(unconnected.join(bands.select("band", "n"), "band"), with_sketches(texts), least)
        else:
            centre = unconnected.groupBy("band").agg(F.min(F.struct(F.xxhash64("line", F.lit(turn)), F.col("line").alias("other"), F.col("group").alias("other_group"))).alias("centre"))
            near = (unconnected.join(centre.select("band", "centre.other", "centre.other_group"), "band").where("group != other_group")
                    .select(*_pair(F.col("line"), F.col("other"))).distinct())
        new = compare(near).checkpoint()
        groups = connected_components(new if groups is None else groups.union(new)).withColumnsRenamed({"node": "line", "component": "group"})
        if last:
            return groups
        found, turn = new.count(), turn + 1
        unconnected = members.join(groups, "line", "left").select("band", "line", F.coalesce("group", "line").alias("group")).checkpoint()


def repeated_lines(rows: DataFrame, key: str = "doc_id", column: str = "text", least: float = 0.8) -> DataFrame:
    """The lines of each document: ``n_lines`` and ``dropped``, the places (from 0) of lines to leave out.

    Lines are compared in lower case without white space around them; those
    without a word are never dropped. Of each component the line of the smallest
    ``key`` stays, and there the first. Rows equal in every column count as one
    document. Null and empty texts have no lines. Returns the row key too.
    """
    keyed = with_row_key(rows).select(*dict.fromkeys([key, *ROW_KEY]), F.lower(column).alias("_text"))
    texts = (keyed.select(key, *ROW_KEY, F.posexplode(F.split("_text", "\n")).alias("place", "text"))
             .withColumn("text", F.btrim("text", F.lit(" \t\n\x0b\f\r"))).where("text != ''")
             .withColumn("line", F.xxhash64("text")))
    lines = with_bands(texts).checkpoint()
    members = shared_bands(lines.select("line", F.explode("bands").alias("band"))).checkpoint()
    lines = lines.drop("bands")
    wanted = members.select("line").distinct().checkpoint()
    compared = (with_possible(texts.select("line", "text"), *possible(wanted)).groupBy("line").agg(F.first("text").alias("text"))
                .join(wanted, "line", "left_semi").checkpoint())
    linked = line_groups(members, compared, least)
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), *ROW_KEY, "place")).alias("first")
    firsts = (lines.groupBy("line").agg(first).join(linked, "line", "left").groupBy(F.coalesce("group", "line"))
              .agg(F.min("first").alias("first")).select(*(F.col("first")[c].alias(c) for c in [*ROW_KEY, "place"])))
    marked = lines.select(*ROW_KEY, "place").distinct().join(firsts.withColumn("_kept", F.lit(True)), [*ROW_KEY, "place"], "left")
    dropped = marked.groupBy(*ROW_KEY).agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(
        F.when(F.col("_kept").isNull(), F.col("place")))).alias("dropped"))
    return (keyed.drop("_text").join(dropped, ROW_KEY, "left")
            .withColumns({"n_lines": F.coalesce("n_lines", F.lit(0)), "dropped": F.coalesce("dropped", F.array().cast("array<int>"))}))


def without_repeated_lines(rows: DataFrame, key: str = "doc_id", column: str = "text", least: float = 0.8) -> DataFrame:
    """The documents with every repeated line left out of ``column``; all rows and columns stay."""
    dropped = repeated_lines(rows, key, column, least).where(F.size("dropped") > 0).select(*ROW_KEY, "dropped").distinct()
    joined = with_row_key(rows).join(dropped, ROW_KEY, "left")
    lines = F.filter(F.split(F.col(column), "\n"), lambda _, place: ~F.array_contains("dropped", place))
    text = F.when(F.col("dropped").isNull(), F.col(column)).otherwise(F.array_join(lines, "\n"))
    return joined.withColumn(column, text).select(*(F.col(f"`{c}`") for c in rows.columns))
