"""URL filters from association rules.

Given host and path rules judge part of all pages. FP-growth mines those pages
for combinations of URL tokens that go with blocking; the confident ones judge
the rest. Each mined rule is indexed under its rarest token, so a URL is only
compared with rules that share one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns

BLOCK, ALLOW = "block", "allow"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for null and without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, and parts of the path with numbers as ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, r"[/._-]"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda x: F.length(x) > 5))


def apply_rules(pages: DataFrame, rules: Sequence[HostRule], column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the longest fitting rule with its verdict (``rule``, ``given``; null if none fits)."""
    host, path = split_url(F.col(column))
    pages = pages.withColumns({"host": host, "path": path})
    rule, given = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == own.host) | F.col("host").endswith("." + own.host)) & F.col("path").startswith(own.path)
        rule, given = F.when(fits, own.host + own.path).otherwise(rule), F.when(fits, own.verdict).otherwise(given)
    return pages.withColumns({"rule": rule, "given": given})


def minimal(found: DataFrame) -> DataFrame:
    """The combinations (``items``, and ``first``, one of them) that contain no other one.

    Goes from the smallest to the largest, so each is compared with minimal ones only.
    """
    kept, left = found.limit(0), found.checkpoint()
    while (least := left.agg(F.min(F.size("items"))).first()[0]) is not None:
        own, larger = left.where(F.size("items") == least), left.where(F.size("items") > least)
        kept = kept.union(own)
        covered = (larger.select("items", F.explode("items").alias("first"))
                   .join(own.select("first", F.col("items").alias("part")), "first")
                   .where(F.size(F.array_except("part", "items")) == 0).select("items").distinct())
        left = larger.join(covered, "items", "left_anti").select(*found.columns).checkpoint()
    return kept


def mine(judged: DataFrame, support: float = 0.002, confidence: float = 0.7) -> tuple[list[tuple[str, ...]], dict[str, str]]:
    """Token combinations of which at least ``confidence`` of the judged URLs are blocked.

    Blocked URLs with the combination are at least ``support`` of the judged
    ones. Combinations that contain another one would block nothing more and
    are left out. Each has its rarest token first.

    Tokens that occur in exactly the same URLs are mined as one, or all subsets
    of them would be combinations. The second result names the token that stands
    for each of these.
    """
    blocked = F.col("given") == BLOCK
    baskets = judged.where(F.col("given").isNotNull()).select(
        tokens(F.col("host"), F.col("path")).alias("items"), blocked.alias("blocked"), F.monotonically_increasing_id().alias("_id")).checkpoint()
    least = math.ceil(support * baskets.count())
    urls = [F.bit_xor(F.xxhash64(F.lit(seed), "_id")).alias(f"urls_{seed}") for seed in (1, 2)]  # equal for equal sets of URLs
    counts = (baskets.select(F.explode("items").alias("first"), "blocked", "_id").groupBy("first")
              .agg(F.count("*").alias("n"), F.count_if("blocked").alias("hits"), *urls).where(F.col("hits") >= max(least, 1)).checkpoint())
    sure = F.col("hits") / F.col("n") >= confidence
    single = [(r["first"],) for r in counts.where(sure).collect()]
    stands: dict[tuple, str] = {}
    twins = {r["first"]: stands.setdefault((r["n"], r["urls_1"], r["urls_2"]), r["first"])
             for r in counts.where(~sure).orderBy("first").collect()}  # only these can be part of a larger one
    mixed = list(stands.values())
    if not mixed:
        return sorted(single), twins
    model = FPGrowth(itemsCol="items", minSupport=support).fit(baskets.select(F.concat(
        F.filter("items", lambda token: token.isin(mixed)),
        F.when(F.col("blocked"), F.array(F.lit(BLOCK))).otherwise(F.array().cast("array<string>"))).alias("items")))
    has_block = F.array_contains("items", BLOCK)
    found = (model.freqItemsets.select(F.array_sort(F.array_remove("items", BLOCK)).alias("items"),
                                       F.when(has_block, F.col("freq")).alias("hits"), F.when(~has_block, F.col("freq")).alias("n"))
             .groupBy("items").agg(F.max("hits").alias("hits"), F.max("n").alias("n"))
             .where((F.size("items") > 1) & sure).select("items"))
    rarest = (found.select("items", F.explode("items").alias("first")).join(counts, "first")
              .groupBy("items").agg(F.min_by("first", F.struct("n", "first")).alias("first")))
    return sorted(single + [(r["first"], *(t for t in r["items"] if t != r["first"])) for r in minimal(rarest).collect()]), twins


def judge(pages: DataFrame, rules: Sequence[HostRule], column: str = "url", **options) -> DataFrame:
    """Add ``verdict``: the given rule's, else block if a mined combination fits and allow if none does.

    URLs without host and path have no tokens and are allowed.
    """
    judged = apply_rules(pages, rules, column)
    index: dict[str, list[frozenset]] = {}
    combinations, twins = mine(judged, **options)
    for first, *rest in combinations:
        index.setdefault(first, []).append(frozenset(rest))
    shared = pages.sparkSession.sparkContext.broadcast((index, twins))

    def fits(urls: pa.Array) -> list[pa.Array]:
        found, (index, twins) = [], shared.value
        for url in urls.to_pylist():
            own = frozenset(twins.get(token, token) for token in (url.split("/") if url else ()))
            found.append(any(rest <= own for token in own for rest in index.get(token, ())))
        return [pa.array(found, pa.bool_())]

    open_ = F.when(F.col("given").isNull(), F.array_join(tokens(F.col("host"), F.col("path")), "/"))  # no token holds a slash
    judged = append_columns(judged.withColumn("_tokens", open_), "_tokens", [T.StructField("_mined", T.BooleanType())], fits)
    return judged.withColumn("verdict", F.coalesce("given", F.when(F.col("_mined"), BLOCK).otherwise(ALLOW))).drop(
        "given", "_tokens", "_mined")
