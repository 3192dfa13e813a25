"""An inverted index of rental listings, so that a search reads only its tokens' postings.

Similar listings lie next to each other in blocks. The index has one row for each
field, token and block, with the postings and with what bounds their scores: the
most occurrences, the shortest field and the highest price. A search first reads
those bounds only. The most promising blocks give the score that a listing must
reach, and of the others only those that can reach it are read.

Each ingest appends a batch. A batch counts once its field lengths are written,
which happens last, so a stopped ingest leaves nothing that a search would see.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.positions import with_position
from ledgerflow.plans.listings import query_tokens, ranked, rarity, token_score, tokens

FIELDS = ["area_name", "business_circle_name", "residential_name", "property_address", "house_type", "orientation", "rent_type"]
BLOCK = 256
#: Folders into which the tokens of a city and kind are spread.
BUCKETS = 32

POSTINGS = ("field string, token string, block long, n long, most int, shortest int, dearest decimal(18,2), "
            "postings array<struct<res_id:string,price:decimal(18,2),tf:int,length:int>>, batch string, city_code string, kind string, bucket int")
LENGTHS = "city_code string, kind string, field string, n_docs long, n_tokens long, batch string"

_SCOPE = ["city_code", "kind"]
_BLOCK = ["batch", "block"]


def _bucket(field: Column, token: Column) -> Column:
    return F.pmod(F.xxhash64(field, token), F.lit(BUCKETS)).cast("int")


def add_to_index(listings: DataFrame, path: str, fields: list[str] = FIELDS, block: int = BLOCK) -> None:
    """Append listings (``res_id``, ``price``, city, kind and ``fields``) to the index at ``path``."""
    order = F.struct(*_SCOPE, *fields, "res_id", F.monotonically_increasing_id())
    placed = with_position(listings.select(*_SCOPE, "res_id", "price", *fields, order.alias("_order")), "_order") \
        .withColumn("block", F.floor((F.col("position") - 1) / block))
    each_field = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("tokens")) for f in fields]))
    read = placed.select(*_SCOPE, "block", "res_id", "price", each_field.alias("f")).select("*", "f.*", F.size("f.tokens").alias("length")).drop("f")
    counted = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("token"), F.size(F.filter("tokens", lambda x: x == t)).alias("tf")))
    batch = uuid.uuid4().hex
    postings = read.select(*_SCOPE, "block", "field", "res_id", "price", "length", F.inline(counted)) \
        .groupBy(*_SCOPE, "block", "field", "token").agg(
            F.count(F.lit(1)).alias("n"), F.max("tf").alias("most"), F.min("length").alias("shortest"), F.max("price").alias("dearest"),
            F.collect_list(F.struct("res_id", "price", "tf", "length")).alias("postings")) \
        .withColumns({"batch": F.lit(batch), "bucket": _bucket(F.col("field"), F.col("token"))})
    # A bucket's blocks go to several files, so a token that every listing has doesn't keep one task busy.
    postings.repartition(*_SCOPE, "bucket", F.floor(F.col("block") / 1024)).sortWithinPartitions(*_SCOPE, "bucket", "field", "token", "block") \
        .write.mode("append").partitionBy(*_SCOPE, "bucket").parquet(f"{path}/postings")
    read.groupBy(*_SCOPE, "field").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("length").alias("n_tokens")).withColumn("batch", F.lit(batch)) \
        .coalesce(1).write.mode("append").parquet(f"{path}/lengths")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def search_index(spark: SparkSession, path: str, city: str, kind: str, min_price, must: dict[str, str],
                 must_not: dict[str, str] | None = None, k: int = 100) -> DataFrame:
    """The same listings, scores and ranks as :func:`ledgerflow.plans.listings.search` over all indexed listings.

    At least one ``must`` clause is needed; one without tokens matches nothing.
    """
    if not must:
        raise ValueError("an index search needs a must clause")
    lengths = spark.read.schema(LENGTHS).parquet(f"{path}/lengths").where((F.col("city_code") == city) & (F.col("kind") == kind))
    sizes = {r["field"]: r for r in lengths.groupBy("field").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).collect()}
    wanted = [(f, t) for f, text in must.items() for t in query_tokens(text)]
    banned = [(f, t) for f, text in (must_not or {}).items() for t in query_tokens(text)]
    buckets = spark.createDataFrame(wanted + banned or [("", "")], "field string, token string") \
        .select(_bucket(F.col("field"), F.col("token"))).distinct().collect()

    def is_one_of(terms: list[tuple[str, str]]) -> Column:
        return _any([(F.col("field") == f) & (F.col("token") == t) for f, t in terms])

    stored = spark.read.schema(POSTINGS).parquet(f"{path}/postings") \
        .where((F.col("city_code") == city) & (F.col("kind") == kind) & F.col("bucket").isin([r[0] for r in buckets])) \
        .where(is_one_of(wanted + banned)).join(F.broadcast(lengths.select("batch").distinct()), "batch", "left_semi")
    counts = {(r["field"], r["token"]): r["n"] for r in stored.groupBy("field", "token").agg(F.sum("n").alias("n")).collect()}

    def added_up(tf_of, length_of) -> Column:
        """The score from each token's count, in the same order as a scan adds it up."""
        return sum((token_score(rarity(sizes[f]["n_docs"], counts.get((f, t), 0)), tf_of(f, t), length_of(f, t),
                                sizes[f]["n_tokens"] / sizes[f]["n_docs"]) for f, t in wanted if f in sizes), F.lit(0.0))

    def of(column: str, f: str, t: str | None = None) -> Column:
        return F.max(F.when((F.col("field") == f) & (F.lit(True) if t is None else F.col("token") == t), F.col(column)))

    def some_of_each(found: dict[tuple[str, str], Column]) -> Column:
        return reduce(lambda a, b: a & b, [_any([found[f, t].isNotNull() for g, t in wanted if g == f]) for f in must])

    names = {term: f"_{i}" for i, term in enumerate(dict.fromkeys(wanted))}
    most = {term: F.col(f"most{n}") for term, n in names.items()}
    limits = stored.groupBy(*_BLOCK).agg(
        F.max("dearest").alias("dearest"), *[of("most", *term).alias(f"most{n}") for term, n in names.items()],
        *[of("shortest", *term).alias(f"shortest{n}") for term, n in names.items()]) \
        .where(some_of_each(most) & (F.col("dearest") > F.lit(min_price))) \
        .select(*_BLOCK, added_up(lambda f, t: F.coalesce(most[f, t], F.lit(0)),
                                  lambda f, t: F.coalesce(f"shortest{names[f, t]}", F.lit(0))).alias("reach"))

    def scored(blocks: DataFrame) -> DataFrame:
        rows = stored.join(blocks.select(*_BLOCK), _BLOCK, "left_semi").select("field", "token", *_BLOCK, F.inline("postings"))
        tf = {term: F.col(f"tf{n}") for term, n in names.items()}
        found = rows.where(F.col("price") > F.lit(min_price)).groupBy(*_BLOCK, "res_id").agg(
            F.bool_or(is_one_of(banned)).alias("banned"), *[of("tf", *term).alias(f"tf{n}") for term, n in names.items()],
            *[of("length", f).alias(f"length_{f}") for f in must])
        return found.where(some_of_each(tf) & ~F.col("banned")).select("res_id", added_up(
            lambda f, t: F.coalesce(tf[f, t], F.lit(0)), lambda f, t: F.col(f"length_{f}")).alias("score"))

    first = scored(limits.orderBy(F.desc("reach"), *_BLOCK).limit(-(-2 * k // BLOCK) + 1)).orderBy(F.desc("score")).limit(k).collect()
    least = min(r["score"] for r in first) if len(first) == k else 0.0
    return ranked(scored(limits.where(F.col("reach") >= F.lit(least * (1 - 1e-9)))), k)
