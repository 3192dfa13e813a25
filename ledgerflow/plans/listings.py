"""Rental listings: validate and route a delimited feed, store it partitioned by
city and rental kind, and search it with BM25 ranking.

The feed is read by Spark's CSV reader with quoting off and a corrupt-record
column, so rows with the wrong number of fields are flagged on the executors
and returned as rejects. Search tokenizes each field with native regular
expressions, computes the collection statistics in one aggregate (a single
row, brought to the driver as literals), filters, scores and takes the top k
without a full sort.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.snapshots import staged

# Fields of a feed line that the jobs read, by position; the others only count.
READ_FIELDS = {0: "res_id", 3: "m_detail_url", 4: "city_name", 5: "area_name", 6: "business_circle_name", 7: "residential_name",
               8: "property_address", 9: "house_type", 11: "orientation", 14: "price", 16: "rent_type", 22: "datestr"}
FEED_FIELDS = [READ_FIELDS.get(i, f"field_{i}") for i in range(23)]
KEPT_FIELDS = ["res_id", "city_name", "area_name", "business_circle_name", "residential_name", "property_address",
               "house_type", "orientation", "price", "rent_type", "datestr"]
# City names of the feed and their routing codes; anything else routes to hz.
CITY_CODES = {"上海市": "sh", "南京市": "nj", "苏州市": "sz"}
DEFAULT_CITY = "hz"
WHOLE_FLAT, SHARED = "zheng", "he"
K1, B = 1.2, 0.75
# Unicode blocks of Han characters.
HAN = "\u2e80-\u2fdf\u3005\u3007\u3021-\u3029\u3038-\u303b\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


@dataclass
class Ingest:
    accepted: DataFrame
    rejected: DataFrame  # line, reason


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed's lines as 23 string fields plus ``_corrupt`` (the raw line of
    rows with the wrong number of fields). Header skipped, no quoting."""
    schema = ", ".join(f"`{f}` string" for f in FEED_FIELDS) + ", _corrupt string"
    return (spark.read.schema(schema).option("header", True).option("sep", ",").option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def route_city(city_name: Column) -> Column:
    expr = None
    for name, code in CITY_CODES.items():
        expr = F.when(city_name == name, F.lit(code)) if expr is None else expr.when(city_name == name, F.lit(code))
    return expr.otherwise(F.lit(DEFAULT_CITY))


def route_kind(detail_url: Column) -> Column:
    return F.when(detail_url.contains(f"/{WHOLE_FLAT}/"), F.lit(WHOLE_FLAT)).otherwise(F.lit(SHARED))


def ingest(feed: DataFrame) -> Ingest:
    """Validate the feed: keep 11 fields, cast the price, route by city and kind."""
    price = F.expr("try_cast(price as decimal(18,2))")
    checked = feed.withColumn("_price", price)
    bad_arity = F.col("_corrupt").isNotNull()
    accepted = checked.where(~bad_arity & F.col("_price").isNotNull()).select(
        *[F.col("_price").alias("price") if f == "price" else F.col(f) for f in KEPT_FIELDS],
        route_city(F.col("city_name")).alias("city_code"), route_kind(F.col("m_detail_url")).alias("kind"))
    rejected = checked.where(bad_arity | F.col("_price").isNull()).select(
        F.coalesce(F.col("_corrupt"), F.concat_ws(",", *[F.col(f"`{f}`") for f in FEED_FIELDS])).alias("line"),
        F.when(bad_arity, F.lit("field_count")).otherwise(F.lit("price")).alias("reason"))
    return Ingest(accepted, rejected)


def store(spark: SparkSession, accepted: DataFrame, path: str, existing: DataFrame | None = None,
          add_to_index: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Append listings partitioned by city and kind; a res_id already present in
    its partition is a conflict and is returned, not overwritten. Of listings that
    share a res_id within the feed the first by its fields is stored, the others
    are conflicts too. ``add_to_index`` gets the listings that were stored."""
    keys = ["city_code", "kind", "res_id"]
    order = Window.partitionBy(*keys).orderBy(*accepted.columns)
    numbered = accepted.withColumn("_place", F.row_number().over(order))
    fresh = numbered.where("_place = 1").drop("_place")
    conflicts = numbered.where("_place > 1").drop("_place")
    if existing is not None:
        present = existing.select(*keys)
        conflicts = conflicts.unionByName(fresh.join(present, keys, "left_semi"))
        fresh = fresh.join(present, keys, "left_anti")
    with staged(fresh) as ready:
        ready.write.mode("append").partitionBy("city_code", "kind").parquet(path)
        if add_to_index:
            add_to_index(ready)
    return conflicts


# --------------------------------------------------------------------------- search

def query_tokens(text: str) -> list[str]:
    """Tokens of a query string, by the same rule as :func:`tokens`."""
    spaced = re.sub(f"([{HAN}])", r" \1 ", (text or "").lower())
    return re.findall(r"[^\W_]+", spaced)


def tokens(col: Column) -> Column:
    """Lower-cased runs of letters or digits, each Han character a token of its own;
    a missing (NULL) field has no tokens, so it counts as length 0 in BM25."""
    spaced = F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), r"(\p{IsHan})", " $1 ")
    return F.regexp_extract_all(spaced, F.lit(r"[\p{L}\p{N}]+"), 0)


def _equals(token: str):
    return lambda x: x == F.lit(token)


def rarity(n_docs: int, n_with: int) -> float:
    """A token's weight: how few of the listings have it (BM25's idf)."""
    return math.log(1 + (n_docs - n_with + 0.5) / (n_with + 0.5))


def token_score(idf: float, tf: Column, length: Column, mean_length: float) -> Column:
    """What ``tf`` occurrences of a token in a field of ``length`` tokens add to the score."""
    norm = (1 - B + B * length / F.lit(mean_length)) if mean_length else F.lit(1 - B)
    return F.lit(idf) * tf * (K1 + 1) / (tf + F.lit(K1) * norm)


def search(listings: DataFrame, city: str, kind: str, min_price, must: dict[str, str],
           must_not: dict[str, str] | None = None, k: int = 100) -> DataFrame:
    """Top ``k`` listings of one city and kind above ``min_price`` that match every
    ``must`` clause (any query token in the field) and no ``must_not`` clause,
    ranked by BM25 (k1 1.2, b 0.75) summed over the must clauses; filters do not
    score. Ties go to the smaller res_id. Returns res_id, score, rank."""
    must_not = must_not or {}
    scope = listings.where((F.col("city_code") == city) & (F.col("kind") == kind))
    fields = sorted(set(must) | set(must_not))
    tok = scope.select("res_id", "price", *[tokens(F.col(f)).alias(f"_t_{f}") for f in fields])
    qt = {f: query_tokens(q) for f, q in must.items()}
    stats_cols = [F.count(F.lit(1)).alias("n_docs")]
    for f in must:
        stats_cols.append(F.avg(F.size(f"_t_{f}")).alias(f"avgdl_{f}"))
        for i, t in enumerate(qt[f]):
            stats_cols.append(F.count_if(F.array_contains(f"_t_{f}", t)).alias(f"n_{f}_{i}"))
    stats = tok.agg(*stats_cols).first()
    n_docs = stats["n_docs"]
    kept = tok.where(F.col("price") > F.lit(min_price))
    for f, q in must.items():
        kept = kept.where(F.arrays_overlap(F.col(f"_t_{f}"), F.array(*[F.lit(t) for t in qt[f]])) if qt[f]
                          else F.lit(False))
    for f, q in must_not.items():
        nt = query_tokens(q)
        if nt:
            kept = kept.where(~F.arrays_overlap(F.col(f"_t_{f}"), F.array(*[F.lit(t) for t in nt])))
    score = F.lit(0.0)
    for f in must:
        for i, t in enumerate(qt[f]):
            score = score + token_score(rarity(n_docs, stats[f"n_{f}_{i}"]), F.size(F.filter(f"_t_{f}", _equals(t))), F.size(f"_t_{f}"),
                                        stats[f"avgdl_{f}"] or 0.0)
    return ranked(kept.select("res_id", score.alias("score")), k)


def ranked(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``res_id`` and ``score`` with their rank; ties go to the smaller res_id."""
    top = scored.orderBy(F.col("score").desc(), F.col("res_id")).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("res_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
