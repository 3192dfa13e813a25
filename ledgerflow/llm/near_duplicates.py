"""Groups of near-duplicate texts: a similarity join on sets of word n-grams.

Texts of equal sets count once. The others meet in tiles: texts of one size band
whose min-wise hashes agree in a bucket. Within a tile, texts are compared with
one head, again with another, and last across the groups still apart, so copies
never meet pair by pair. Each pair first passes a bound from hashed bitmaps (sets
that differ in ``d`` places of their bitmaps differ in ``d`` n-grams at least),
then the sorted sets are intersected exactly.

Two texts at the least similarity miss each other in all buckets with probability
(1 - 0.8**6)**64, below 4e-9; more similar ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.words import Slice, mixed, slices, words
from ledgerflow.session import checkpointed, release_shuffles

SHINGLE = 5
PERCENT = 80
BUCKETS, ROWS = 64, 6
BITS = 1024
#: A bitmap is a struct of 64-bit parts.
PARTS = [f"p{i}" for i in range(BITS // 64)]
#: Rounds in which a tile's texts meet one head before the groups left over meet in full.
HEADS = 2

# A slice's bitmaps are counted in 8 bytes a bit, so 1024 rows take 8 MB.
_SLICE = {"size": 1 << 18, "most_rows": 1024}
_FACTORS = np.random.default_rng(7).integers(0, 2**31, BUCKETS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(part: Slice, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of a slice's rows one after the other, and where each row's begin.

    A text of fewer words is one n-gram; one without words has none.
    """
    found = words(part)
    counts = np.diff(found.rows)
    row = np.repeat(np.arange(part.rows), counts)
    hashes = np.zeros(len(row), np.uint64)
    for i in range(size):
        own = np.arange(len(row)) + i
        inside = own < found.rows[row + 1]
        hashes[inside] = mixed(hashes[inside] * _STEP + found.hashes[own[inside]] + np.uint64(i + 1))
    place = np.arange(len(row)) - found.rows[row]
    whole = place <= np.maximum(counts[row] - size, 0)
    row, hashes = row[whole], hashes[whole]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[new], hashes[new]
    return hashes, np.searchsorted(row, np.arange(part.rows + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1), **_SLICE):
            hashes, bounds = shingle_sets(part)
            n, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            firsts = bounds[:-1][full]
            prints = np.zeros((part.rows, 2), np.uint64)
            tiles = np.zeros((part.rows, BUCKETS), np.uint64)
            bits = np.zeros((part.rows, BITS // 8), np.uint8)
            if len(full):
                prints[full, 0] = np.add.reduceat(mixed(hashes), firsts)
                prints[full, 1] = np.add.reduceat(mixed(hashes ^ _STEP), firsts)
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(BUCKETS):
                    bucket = np.full(len(full), i, np.uint64)
                    for factor in _FACTORS[i * ROWS:(i + 1) * ROWS]:
                        bucket = mixed(bucket * _STEP + np.minimum.reduceat(small * factor, firsts))
                    tiles[full, i] = bucket
                row = np.repeat(np.arange(part.rows), n)
                odd = np.bincount(row * BITS + (hashes & np.uint64(BITS - 1)).astype(np.int64), minlength=part.rows * BITS) % 2
                bits = np.packbits(odd.reshape(part.rows, BITS).astype(bool), axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(tiles.view(np.int64).ravel()), BUCKETS).cast(pa.list_(pa.int64()))
            parts = pa.StructArray.from_arrays([pa.array(x) for x in np.ascontiguousarray(bits).view(np.int64).T.copy()], PARTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows), pa.array(n.astype(np.int64)), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), lists, parts], ["doc_id", "n", "print_1", "print_2", "tiles", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1), **_SLICE):
            hashes, bounds = shingle_sets(part)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows),
                                              pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])])], ["id", "grams"])


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")  # two sorted runs are merged
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _bounds(n_a: Column, bits_a: Column, n_b: Column, bits_b: Column) -> tuple[Column, Column]:
    """Twice the most n-grams that two sets share, and twice the least size of their union then.

    Sets whose bitmaps differ in d places share (n_a + n_b - d) / 2 at most.
    """
    differ = sum((F.bit_count(bits_a[p].bitwiseXOR(bits_b[p])) for p in PARTS), F.lit(0))
    return n_a + n_b - differ, n_a + n_b + differ


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by exact intersection."""
    grams = [sets.select(F.col("id").alias(s), F.col("grams").alias(f"grams_{s}")) for s in "ab"]
    return pairs.join(grams[0], "a").join(grams[1], "b").select("a", "b", "grams_a", "grams_b").mapInArrow(_intersect, "a long, b long")


def _head_pairs(members: DataFrame, marks: DataFrame, turn: int) -> DataFrame:
    """Each text with the likeliest of its tiles' heads that its group doesn't hold yet."""
    order = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
    heads = checkpointed(members.groupBy("tile", "band").agg(F.min_by(F.struct("id", "n", "own"), order).alias("head")))
    pairs = members.join(heads, ["tile", "band"]).where(F.col("own") != F.col("head.own")) \
        .where(_similar_sizes(F.col("n"), F.col("head.n"))).select(F.col("id").alias("a"), F.col("head.id").alias("b")).distinct()
    sides = [marks.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab"]
    both, all_ = _bounds(*map(F.col, ["n_a", "bits_a", "n_b", "bits_b"]))
    near = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", both.alias("both"), all_.alias("all"))
    return near.where(100 * F.col("both") >= PERCENT * F.col("all")) \
        .groupBy("a").agg(F.max_by("b", F.struct(F.col("both") / F.col("all"), "b")).alias("b"))


def _tile_pairs(members: DataFrame, marks: DataFrame) -> DataFrame:
    """All pairs of texts of different groups within a tile that their bitmaps allow.

    The bitmaps travel with the members, so a pair that they rule out is never a row.
    """
    apart = members.groupBy("tile", "band").agg((F.min("own") != F.max("own")).alias("apart"), F.min("guest").alias("guests")) \
        .where("apart and not guests").select("tile", "band")
    left = checkpointed(members.join(apart, ["tile", "band"]).join(marks.select("id", "bits"), "id"))
    right = left.select("tile", "band", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "own", "guest", "bits")])
    both, all_ = _bounds(*map(F.col, ["n", "bits", "other_n", "other_bits"]))
    # Two guests of a band meet in their own band.
    return left.join(right, ["tile", "band"]).where("own < other_own and not (guest and other_guest)") \
        .where(_similar_sizes(F.col("n"), F.col("other_n"))).where(100 * both >= PERCENT * all_) \
        .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Texts are linked if their sets of five-word n-grams have at least 80 % in
    common; a component is named by its smallest ``doc_id``. Empty and NULL texts
    are linked with nothing. Repeated rows are answered each; rows without an id
    take no part and name no component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(texts.mapInArrow(
        _signatures, "doc_id long, n long, print_1 long, print_2 long, tiles array<long>, bits struct<" + ",".join(f"{p}:long" for p in PARTS) + ">"))
    same = ["print_1", "print_2", "n"]
    sets_of = signed.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    first = signed.join(sets_of.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same]).dropDuplicates(["doc_id"])
    rows = first.select(F.col("doc_id").alias("id"), "n", F.explode("tiles").alias("tile"))
    shared = rows.groupBy("tile").count().where("count > 1").select("tile")
    band = F.floor(F.log("n") / float(np.log(100 / PERCENT))).cast("int")
    tiles = checkpointed(rows.join(shared, "tile").select(
        "id", "n", "tile", F.explode(F.array(F.struct(band.alias("band"), F.lit(False).alias("guest")), F.struct((band + 1).alias("band"), F.lit(True).alias("guest")))).alias("at"))
        .select("id", "n", "tile", "at.*"))
    release_shuffles(docs.sparkSession)
    ids = tiles.select("id").distinct()
    marks = checkpointed(first.select(F.col("doc_id").alias("id"), "n", "bits").join(ids, "id"))
    # An id that is repeated with different texts stands for the first of them.
    sets = checkpointed(texts.withColumnRenamed("doc_id", "id").join(ids, "id").groupBy("id").agg(F.min("text").alias("text")).mapInArrow(_sets, "id long, grams binary"))
    release_shuffles(docs.sparkSession)

    def grouped(found: DataFrame | None) -> DataFrame:
        if found is None:
            return tiles.withColumn("own", F.col("id"))
        return tiles.join(found, "id", "left").withColumn("own", F.coalesce("component", "id")).drop("component")

    found = None
    for turn in range(HEADS + 1):
        members = grouped(found)
        pairs = _head_pairs(members, marks, turn) if turn < HEADS else _tile_pairs(members, marks)
        new = checkpointed(_linked(pairs, sets))
        links = new if found is None else new.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b")))
        found = components(links)
        release_shuffles(docs.sparkSession)
    classes = sets_of.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count once, rows that share only their id are
    judged each by its text. Empty and NULL texts have no duplicates under other
    ids. Rows without an id stay. Columns of any name are kept.
    """
    # A number for each distinct pair of id and text takes the place of ids, which may repeat.
    number = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")))
    named = docs.where("doc_id is not null")
    rows = named.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), number.alias("number"))
    groups = group_near_duplicates(named.select(number.alias("doc_id"), "text")).select(F.col("doc_id").alias("number"), "component_id").distinct()
    first = rows.select("doc_id", "number").join(groups, "number").groupBy("component_id").agg(F.min(F.struct("doc_id", "number")).alias("first"))
    one = Window.partitionBy("number").orderBy(F.xxhash64("row"))
    kept = rows.join(first.select("first.number"), "number").withColumn("place", F.row_number().over(one)).where("place = 1").select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
