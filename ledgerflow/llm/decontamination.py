"""Training documents that repeat passages of a benchmark.

The hashes of the benchmark's word windows form a table that is sent to every
task. Each document's windows are hashed where the document is read and looked
up in it; where a hash is found, the words themselves are compared, so a hit is
a true repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
#: Windows up to which the benchmark is broadcast (about 100 bytes each); beyond it the hashes are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOCUMENT = ["row", "doc_id", "text_hash", "n_words"]


def _words(text: str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in small letters; other letters keep their case."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _CAPITALS, _SMALL), _BETWEEN), "")


def _hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _window_hash(hashes: Column, at: Column, size: Column) -> Column:
    """One hash of the ``size`` words from place ``at`` on."""
    return F.xxhash64(F.slice(hashes, at + 1, size))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``hash``, ``window`` (its words, joined by spaces), its ``size`` in words and the ``items`` that
    hold it; a shorter item is one window. Texts without an id give windows too, but no item.
    """
    words = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    return words.select("item_id", "words", _hashes("words").alias("hashes"), size.alias("size"),
                        F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at")) \
        .select("item_id", "size", _window_hash(F.col("hashes"), F.col("at"), F.col("size")).alias("hash"),
                F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ").alias("window")) \
        .groupBy("hash", "window", "size").agg(F.collect_set("item_id").alias("items"))


def _places(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each word of ``texts`` and each size of window, with the ``hash`` of the window that starts there."""
    at = texts.select("*", F.posexplode_outer("hashes").alias("at", "_word"))
    each = [F.struct(F.lit(n).alias("size"), _window_hash(F.col("hashes"), F.col("at"), F.lit(n)).alias("hash")) for n in sizes or [1]]
    return at.select(*_DOCUMENT, "words", "at", F.inline(F.array(*each)).alias("own_size", "own_hash"))


def _matches(texts: DataFrame, windows: DataFrame, sizes: list[int], broadcast: bool) -> DataFrame:
    """The places of ``texts`` where one of the ``windows`` stands, and at least one row for each text."""
    places = _places(texts, sizes)
    if broadcast:
        # The window's own size keeps the words out of the join's key: they are joined only where the hash is found.
        own = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ")
        return places.join(F.broadcast(windows), (F.col("own_hash") == F.col("hash")) & (own == F.col("window")), "left") \
            .where("window is not null or at is null or at = 0")
    # Only hashes and places are shuffled; then each text gets its few places back, and the words there are compared.
    known = places.select("text_hash", "at", "own_size", "own_hash").join(windows.select(F.col("hash").alias("own_hash")).distinct(), "own_hash") \
        .groupBy("text_hash").agg(F.collect_set(F.struct("at", "own_size", "own_hash")).alias("known"))
    own = F.array_join(F.slice("words", F.col("at") + 1, F.col("own_size")), " ")
    return texts.join(known, "text_hash", "left").select(*_DOCUMENT, "words", F.inline_outer("known")) \
        .select(*_DOCUMENT, "at", "own_hash", own.alias("own")) \
        .join(windows, (F.col("own_hash") == F.col("hash")) & (F.col("own") == F.col("window")), "left")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each row of ``docs``.

    A word is hit if it lies in a repeated window; a document is contaminated from
    one word in twenty on. NULL and empty texts have no words. Repeated rows are
    answered each; ``text_hash`` tells rows apart that share an id.
    """
    windows = benchmark_windows(benchmark, window)
    count, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_hash.alias("text_hash"), _words("text").alias("words")) \
        .select("row", "doc_id", "text_hash", F.size("words").alias("n_words"), "words", _hashes("words").alias("hashes"))
    span = F.struct("at", (F.col("at") + F.col("size")).alias("end"))
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(F.array_sort("spans"), state, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["at"], acc["end"]))).alias("n")), lambda acc: acc["n"])
    return _matches(texts, windows, sorted(sizes), count <= broadcast_windows) \
        .select(*_DOCUMENT, "items", F.when(F.col("window").isNotNull(), span).alias("span")).groupBy(*_DOCUMENT) \
        .agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")) \
        .select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"), "items") \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; the others stay as they are."""
    bad = find_contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash").distinct()
    own = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (own == bad["text_hash"]), "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")
