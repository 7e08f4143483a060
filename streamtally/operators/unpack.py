"""Unpacking message tables into typed record rows, and their rejects.

Every unpacker parses each message once on the map side, then removes
redelivered copies on the compact parsed form, so a shuffle never carries
the raw message text unless the text itself is the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.arrays import in_array_parts
from streamtally.functions.json import EMPTY, OK, variant_is_integer, variant_text, with_parsed
from streamtally.functions.times import batch_id, parse_instant

ALERT_TOPIC = "device-alerts"
ALERT_FIELDS = ("tid", "mid", "did")
ALERT_BATCH_SECONDS = 20
PERSON_FIELDS = ("name", "sex", "age")
REJECT_KINDS = ("broken", "not_array", "null_element", "bad_element")


def usable_int(text: Column) -> Column:
    """An integer from JSON text: integers, numeric text, or decimals
    truncated toward zero; null when missing, non-numeric or outside INT."""
    return text.try_cast("decimal(38,27)").try_cast("int")


# ------------------------------------------------------------------ alerts

def parsed_alert_messages(messages: DataFrame, topic: str = ALERT_TOPIC,
                          seconds: int = ALERT_BATCH_SECONDS,
                          keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct record of ``topic``: partition, offset, batch_id,
    kind and items (tid, mid, did texts), plus the ``keep`` columns.

    Redelivered copies are equal row for row, so a distinct over the parsed
    columns keeps each record once; it hashes on all of them, which spreads
    a hot partition or gateway evenly.
    """
    records = (messages.where(F.col("topic") == F.lit(topic))
               .select("partition", "offset", batch_id(F.col("append_time"), seconds).alias("batch_id"),
                       *keep, "value"))
    return with_parsed(records, "value", ALERT_FIELDS).drop("value").distinct()


def explode_alerts(parsed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per alert object of the accepted messages."""
    return (parsed.where(F.col("kind") == OK)
            .select("partition", "offset", "batch_id", *extra,
                    F.posexplode("items").alias("position", "a"))
            .select("partition", "offset", F.col("position").cast("int").alias("position"),
                    "batch_id", *extra, "a.tid", "a.mid", "a.did"))


def unpack_alerts(messages: DataFrame, topic: str = ALERT_TOPIC,
                  seconds: int = ALERT_BATCH_SECONDS) -> DataFrame:
    """Alert rows: partition, offset, position, batch_id, tid, mid, did."""
    return explode_alerts(parsed_alert_messages(messages, topic, seconds))


def alert_rejects(messages: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Messages that cannot be unpacked, with the reason: partition, offset,
    value as received, reason. Only rejects are de-duplicated, so the raw
    text shuffled is that of the (rare) rejected messages."""
    records = (messages.where(F.col("topic") == F.lit(topic))
               .select("partition", "offset", "value"))
    return (with_parsed(records, "value", [], kind_col="reason").drop("items")
            .where(F.col("reason").isin(*REJECT_KINDS))
            .distinct())


# ----------------------------------------------------------------- persons

def parsed_person_lines(lines: DataFrame, fields: Sequence[str] = PERSON_FIELDS,
                        keep: Sequence[str] = ("line_no", "received_at", "line")) -> DataFrame:
    """Each line with its kind and items (person fields as text)."""
    return with_parsed(lines.select(*keep), "line", fields)


def person_line_status(parsed: DataFrame) -> DataFrame:
    """Adds ``status``: the line's kind, with ``bad_age`` for an accepted
    array in which some object lacks a usable age."""
    all_ages = F.forall("items", lambda p: usable_int(p["age"]).isNotNull())
    return parsed.withColumn(
        "status", F.when((F.col("kind") == OK) & ~all_ages, F.lit("bad_age")).otherwise(F.col("kind")))


def explode_persons(parsed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Persons of lines where every object has a usable age:
    line_no, position, name, sex, age."""
    return (person_line_status(parsed).where(F.col("status") == OK)
            .select("line_no", *extra, F.posexplode("items").alias("position", "p"))
            .select("line_no", F.col("position").cast("int").alias("position"), *extra,
                    F.col("p.name").alias("name"), F.col("p.sex").alias("sex"),
                    usable_int(F.col("p.age")).alias("age")))


def explode_names(parsed: DataFrame, extra: Sequence[str] = ("received_at",)) -> DataFrame:
    """The name of every object of accepted lines, whatever its age."""
    return (parsed.where(F.col("kind") == OK)
            .select("line_no", *extra, F.posexplode("items").alias("position", "p"))
            .select("line_no", *extra, F.col("position").cast("int").alias("position"),
                    F.col("p.name").alias("name")))


def person_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the reason: line_no, line, reason."""
    return (person_line_status(parsed)
            .where((F.col("status") != OK) & (F.col("status") != EMPTY))
            .select("line_no", "line", F.col("status").alias("reason")))


# ----------------------------------------------------------------- tenants

TENANT_FIELDS = ("tenantId",)


def parsed_tenant_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each file with its kind, the exact text of every element's tenantId
    (numbers as written) and the parsed document for the other fields.

    A long file gives several rows; ``start`` is the place of a row's first event.
    """
    parts = in_array_parts(files.select("path", *keep, "body"), "body")
    return with_parsed(parts, "body", TENANT_FIELDS, doc_col="doc")


def tenant_events(parsed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of accepted files, with typed fields:
    path, position, tenant_id, event_id, event_type, member_id, channel,
    points, occurred_at, attrs, and the element's JSON text as ``value``."""
    elements = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    zipped = F.arrays_zip(F.col("items").alias("t"), elements.alias("e"))
    rows = (parsed.where(F.col("kind") == OK)
            .select("path", *extra, "start", F.posexplode(zipped).alias("position", "z")))
    e = F.col("z.e")
    return rows.select(
        "path", *extra, (F.col("start") + F.col("position")).cast("int").alias("position"),
        F.col("z.t.tenantId").alias("tenant_id"),
        variant_text(e, "eventId").alias("event_id"),
        variant_text(e, "eventType").alias("event_type"),
        variant_text(e, "memberId").alias("member_id"),
        variant_text(e, "channel").alias("channel"),
        F.when(variant_is_integer(e, "points"),
               F.try_variant_get(e, "$['points']", "bigint")).alias("points"),
        parse_instant(variant_text(e, "occurredAt")).alias("occurred_at"),
        F.try_variant_get(e, "$['attrs']", "variant").cast("string").alias("attrs"),
        e.cast("string").alias("value"),
    )


def tenant_file_rejects(parsed: DataFrame) -> DataFrame:
    """Uploaded files that are not JSON arrays of objects: path, reason."""
    return (parsed.where(F.col("kind").isin(*REJECT_KINDS))
            .select("path", F.col("kind").alias("reason")))
