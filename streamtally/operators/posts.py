"""Saving posted alert objects into the alert history (save by id).

A post naming an existing id replaces that row; any other post inserts a new
row. New ids are the table's greatest id plus the post's rank in post order
(``post_id`` is unique and ascending), so ids are unique, never reuse an
existing one, and a replay assigns the same ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.json import variant_is_integer, with_document
from streamtally.operators import merge
from streamtally.operators.unpack import usable_int

COLUMNS = ["id", "tid", "mid", "did", "times", "create_at", "update_at"]
FIELDS = {"tid": "tId", "mid": "mId", "did": "dId", "create_at": "createAt", "update_at": "updateAt"}


def decode_posts(posts: DataFrame) -> DataFrame:
    """Posts decoded into log rows: post_id, is_object, id, tid, mid, did,
    times (0 when missing or null), create_at, update_at."""
    staged = with_document(posts.select("post_id", "body"), F.col("body"), "_doc")
    d = F.col("_doc")
    times_text = F.try_variant_get(d, "$['times']", "string")
    return staged.select(
        "post_id", "body",
        F.coalesce(F.schema_of_variant(d).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.when(variant_is_integer(d, "id"), F.try_variant_get(d, "$['id']", "bigint")).alias("id"),
        *[F.try_variant_get(d, f"$['{src}']", "string").alias(dst) for dst, src in FIELDS.items()],
        F.when(times_text.isNull(), F.lit(0)).otherwise(usable_int(times_text)).alias("times"),
    )


def post_rejects(posts: DataFrame) -> DataFrame:
    """Posts whose body is not a JSON object."""
    return decode_posts(posts).where(~F.col("is_object")).select(
        "post_id", "body", F.lit("not_object").alias("reason"))


def saved_rows(ids: DataFrame, decoded: DataFrame, greatest: int) -> DataFrame:
    """The log rows that decoded posts save: the last of each existing id, and one with a new id for any other post."""
    replacing = decoded.join(ids, "id", "left_semi")
    replacements = merge.last_per_key(replacing, ["id"], ["post_id"], COLUMNS[1:])
    inserting = decoded.join(ids, "id", "left_anti")
    first_post = inserting.agg(F.min("post_id").alias("p")).first()["p"] or 0
    inserts = inserting.select(
        (F.lit(greatest + 1) + F.col("post_id") - F.lit(first_post)).cast("bigint").alias("id"), *COLUMNS[1:])
    return replacements.select(*COLUMNS).unionByName(inserts)


def apply_posts(log: DataFrame, posts: DataFrame) -> DataFrame:
    """The log after saving the posts in post_id order."""
    greatest = log.agg(F.max("id").alias("id")).first()["id"] or 0
    saved = saved_rows(log.select("id"), decode_posts(posts).where("is_object"), greatest)
    return merge.upsert(log.select(*COLUMNS), saved, ["id"])
