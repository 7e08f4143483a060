"""Strict unpacking of JSON-array messages into typed rows.

A message value is classified once into one of these kinds:

* ``empty``        null, empty or blank text, the literal ``null``, or ``[]``
* ``broken``       not strict JSON (unquoted names, single quotes, truncation,
                   plain text, NaN, leading zeros, trailing garbage)
* ``not_array``    valid JSON that is not an array (object, string, number)
* ``null_element`` an array whose first non-object element is ``null``
* ``bad_element``  an array whose first non-object element is anything else
* ``ok``           a non-empty array of objects

Parsing runs on the JVM with ``try_parse_json`` and variant casts, so it
stays inside generated code. Variant values normalise numbers (``1.50``
becomes ``1.5``, ``-0`` becomes ``0``), while fields must keep numbers as
written. Only messages whose requested fields hold such a number (or values
of mixed types, which may hide one) are therefore handed to a small
Arrow-batched helper that reads them with Python's strict parser, keeping
number text as written; the text of every other message stays in the JVM.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = "empty"
BROKEN = "broken"
NOT_ARRAY = "not_array"
NULL_ELEMENT = "null_element"
BAD_ELEMENT = "bad_element"
OK = "ok"


# Stands behind every message while it is parsed, so text after the document shows.
END_MARK = "end of message 5d0c7e"


def with_document(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add a text's JSON document as a variant, null unless the whole text is one document.

    The parser itself stops after the first document. The text is therefore
    parsed as the first of two elements, and the second must be the mark. Of
    repeated field names the last counts. The parse is a column of its own, so
    it runs once however often it is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("_both", F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))))
    pair = parsed.withColumn("_pair", F.try_variant_get("_both", "$", "array<variant>"))
    whole = (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", F.lit(1)), "$", "string") == END_MARK)
    return pair.withColumn(name, F.when(whole, F.get("_pair", F.lit(0)))).drop("_both", "_pair")


def _field_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def items_type(fields: Sequence[str]) -> T.ArrayType:
    """Type of the unpacked items: one struct of texts per array element."""
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def parsed_type(fields: Sequence[str]) -> T.StructType:
    return T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("items", items_type(fields)),
    ])


# ---------------------------------------------------------------- exact path
# The helper below runs in Python workers. Shipping this module by value lets
# executors run it without the package being installed there.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

class _Number(str):
    """Number text exactly as written in the source."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _text(value) -> str | None:
    """JSON field value as text: strings as is, numbers as written."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return str(value)
    return _compact(value)


def _compact(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v)
                          for k, v in sorted(value.items())) + "}"


def classify_text(text: str | None, fields: Sequence[str]):
    """Classify one message and extract ``fields`` from each element.

    Pure Python, exact: numbers keep their written text. Returns
    ``(kind, items)`` where items is a list of tuples of texts (or None).
    """
    if text is None or text.strip() == "":
        return EMPTY, None
    try:
        doc = json.loads(text, parse_float=_Number, parse_int=_Number,
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return BROKEN, None
    if doc is None:
        return EMPTY, None
    if not isinstance(doc, list):
        return NOT_ARRAY, None
    if not doc:
        return EMPTY, None
    for element in doc:
        if element is None:
            return NULL_ELEMENT, None
        if not isinstance(element, dict):
            return BAD_ELEMENT, None
    return OK, [tuple(_text(e.get(f)) for f in fields) for e in doc]


def _exact_udf(fields: Sequence[str]):
    fields = tuple(fields)
    schema = parsed_type(fields)

    @F.pandas_udf(schema)
    def exact(values: pd.Series) -> pd.DataFrame:
        kinds, items = [], []
        for text in values:
            if text is None:
                kinds.append(None)
                items.append(None)
                continue
            kind, rows = classify_text(text, fields)
            kinds.append(kind)
            items.append(None if rows is None else [dict(zip(fields, r)) for r in rows])
        return pd.DataFrame({"kind": kinds, "items": items})

    return exact


# ------------------------------------------------------------------ JVM path

def with_parsed(df: DataFrame, value: str, fields: Sequence[str],
                kind_col: str = "kind", items_col: str = "items", doc_col: str | None = None) -> DataFrame:
    """``df`` plus the message kind and unpacked items of column ``value``.

    ``items`` is set only for kind ``ok``: one struct per element, holding the
    named fields as text (strings unchanged, numbers and booleans as their JSON
    text as written, nested values as JSON, null when missing or null).
    ``doc_col`` also keeps the parsed document (a variant) for further fields.

    The parse is staged so that every step runs once per row: the document;
    then one cast of the whole array to structs of the fields; then kind and
    items. They are emitted by a one-row generator, which keeps later filters
    on kind from being pushed below it (a pushed filter would repeat the
    parse). No step uses a lambda on the common path (higher-order functions
    are interpreted row by row). Only documents holding a fractional or
    exponent number go to the exact helper; the reasons for rejected arrays
    are worked out only in their own (rare) branch.
    """
    fields = list(fields)
    cols = list(df.columns)
    v = F.col(value)
    if fields:
        variant_type = "array<struct<" + ",".join(f"`{f}`:variant" for f in fields) + ">>"
        text_type = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    else:
        variant_type = "array<map<string,variant>>"
        text_type = None
    staged = with_document(df, v, "_doc")
    # One native cast of the whole array to structs of the requested fields;
    # non-object elements become null structs, so their check is rare.
    staged = staged.withColumn("_typed", F.try_variant_get(F.col("_doc"), "$", variant_type))
    if fields:
        # Fractional and exponent numbers lose their written form in a
        # variant, and so does a negative zero. The schema of the requested
        # fields alone finds the former (types that differ between elements
        # merge to VARIANT and are checked too); a substring test gates the
        # negative-zero regex.
        inexact = F.col("_typed").isNotNull() & (
            F.schema_of_variant(F.to_variant_object(F.col("_typed"))).rlike("DECIMAL|DOUBLE|FLOAT|VARIANT")
            | (v.contains("-0") & v.rlike(r"-0\s*[,\]}]")))
    else:
        inexact = F.lit(False)
    staged = staged.withColumn("_exact", _exact_udf(fields)(F.when(inexact, v)))
    doc, typed = F.col("_doc"), F.col("_typed")
    arr = F.try_variant_get(doc, "$", "array<variant>")
    bad = F.filter(arr, lambda e: ~F.schema_of_variant(e).startswith("OBJECT"))
    has_null = F.size(F.array_compact(typed)) < F.size(typed)
    kind = (
        F.when(F.col("_exact.kind").isNotNull(), F.col("_exact.kind"))
        .when(v.isNull(), F.lit(EMPTY))
        .when(doc.isNull(), F.when(v.rlike(r"^\s*$"), F.lit(EMPTY)).otherwise(F.lit(BROKEN)))
        .when(F.is_variant_null(doc), F.lit(EMPTY))
        .when(typed.isNotNull(),
              F.when(F.size(typed) == 0, F.lit(EMPTY))
              .when(~has_null, F.lit(OK))
              .when(F.is_variant_null(F.try_element_at(bad, F.lit(1))), F.lit(NULL_ELEMENT))
              .otherwise(F.lit(BAD_ELEMENT)))
        .when(arr.isNull(), F.lit(NOT_ARRAY))
        .when(F.is_variant_null(F.try_element_at(bad, F.lit(1))), F.lit(NULL_ELEMENT))
        .otherwise(F.lit(BAD_ELEMENT))
    )
    staged = staged.withColumn("_kind", kind)
    if fields:
        jvm_items = typed.cast(text_type)
    else:
        jvm_items = F.lit(None).cast(items_type(fields))
    items = (F.when(F.col("_exact.kind").isNotNull(), F.col("_exact.items"))
             .when(F.col("_kind") == OK, jvm_items))
    parts = [F.col("_kind").alias(kind_col), items.alias(items_col)]
    if doc_col:
        parts.append(F.col("_doc").alias(doc_col))
    out = F.inline(F.array(F.struct(*parts)))
    return staged.select(*cols, out)


def variant_text(element: Column, field: str) -> Column:
    """A field of a variant object as text (JSON text for non-strings)."""
    return F.try_variant_get(element, _field_path(field), "string")


def variant_is_integer(element: Column, field: str) -> Column:
    """True when the field holds a JSON integer within BIGINT range."""
    v = F.try_variant_get(element, _field_path(field), "variant")
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
