"""Keys for whole rows, so that decisions made on narrow rows can be carried back to full ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["_row_a", "_row_b"]


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part: the CRC-32 of the key's text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add two 64-bit hashes over all columns. Only rows that are equal in every column share them.

    Maps are compared as JSON text, so their entries have to be in the same order.
    """
    text = lambda c: F.to_json(F.struct(f"`{c}`")) if "map<" in rows.schema[c].dataType.simpleString() else F.col(f"`{c}`")
    columns = [text(c) for c in rows.columns]
    missing = F.concat(F.lit(""), *(F.col(f"`{c}`").isNull().cast("string") for c in rows.columns))  # a hash skips nulls
    return rows.withColumns({ROW_KEY[0]: F.xxhash64(*columns, missing), ROW_KEY[1]: F.xxhash64(missing, *reversed(columns))})


def keep_one_each(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The keyed rows named in ``keys``, one of each if some are equal in every column."""
    return (rows.join(keys.select(*ROW_KEY), ROW_KEY, "left_semi")
            .dropDuplicates(ROW_KEY).select(*(F.col(f"`{c}`") for c in columns)))
