"""Text helpers: Java-style comma splitting and JSON rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(value: Column, sep: str = ",") -> Column:
    """Split like Java's ``String.split``: trailing empty tokens are dropped.

    ``'a,,b,,'`` gives ``a``, empty, ``b``; ``','`` gives nothing; an empty
    string gives one empty token. ``sep`` is a single literal character.
    """
    quoted = "\\" + sep if not sep.isalnum() else sep
    stripped = F.regexp_replace(value, f"{quoted}+\\z", "")
    return (F.when(value.isNull(), F.lit(None))
            .when(value == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def json_keep_nulls(*cols: Column, pretty: bool = True) -> Column:
    """A JSON object of the columns that keeps null fields.

    Null strings are written as ``""``; other null values stay ``null``.
    """
    options = {"ignoreNullFields": "false", "pretty": "true" if pretty else "false"}
    return F.to_json(F.struct(*cols), options)


def json_drop_nulls(*cols: Column) -> Column:
    """A compact JSON object of the columns; null fields are left out."""
    return F.to_json(F.struct(*cols))
