"""Scores whole texts with a hierarchical Pitman-Yor language model.

A word is drawn from the restaurant of its context, the word before it. Contexts
that end in the same two characters share those characters' restaurant as their
parent, those that end in the same character share the next one, and all share the
root. Each word's customers are seated at tables by Gibbs sampling, and the
predictive probabilities of several samples are averaged.

The model is spread over shards by word, so all tables at which a word is served,
up to the root, are in one task. The totals of a context's restaurant are summed in
the shard that the context falls to, and sent to the shards whose words follow it;
only the totals of the restaurants above, one number for each of at most 65,793,
are common to all. Documents stay in blocks; a block asks each shard once for every
distinct word and context that it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import fold
from ledgerflow.llm.words import slices, words
from ledgerflow.session import checkpointed, dealt, release_shuffles

#: Bits of a context's ending by which the restaurants above its own are shared.
ENDINGS = (16, 8, 0)
BURN_IN, SAMPLES = 3, 4
STRENGTH = 1.0

_END = np.uint64(0x1234567)  # stands for a text's end
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint16)
#: Where the common totals of each level begin; the last two are all contexts' sums and the number of known words.
_PLACES = np.cumsum([0, *[1 << bits for bits in ENDINGS], 1, 1])

_REQUEST = "block long, shard long, n_words long, n_pairs long, words binary, sizes binary, hashes binary, endings binary, counts binary"
_PART = "shard long, part long, n long, hashes binary, endings binary, customers binary, tables binary, common binary"
_TOTALS = "shard long, part long, customers binary, tables binary, common binary"
_ANSWER = "block long, shard long, n_words long, n_pairs long, known binary, scores binary"


def _packed(x: np.ndarray) -> bytes:
    """Compressed with the first bytes of all numbers together, then the second ones and so on, which are more alike."""
    return pa.compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def _packed_steps(x: np.ndarray) -> bytes:
    """For numbers that mostly ascend."""
    return _packed(np.diff(x, prepend=x.dtype.type(0)))


def _unpacked_steps(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.cumsum(_unpacked(data, n, kind), dtype=kind)


def _zipped(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unzipped(table: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["rows"]])


def _owner(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that each 32-bit hash falls to; sorted hashes have sorted shards."""
    return (hashes * np.uint64(shards)) >> np.uint64(32)


class Block(NamedTuple):
    """Distinct words of some documents, the contexts of each, and which of these pairs each token is."""

    words: np.ndarray     # sorted hashes
    contexts: np.ndarray  # sorted: each word's 32 bits of hash, then its last two characters; 0 for a text's begin
    pairs: np.ndarray     # word's index << 32 | context's index, sorted
    tokens: np.ndarray    # index of each token's pair
    rows: np.ndarray      # row of each token


def read_block(column: pa.ChunkedArray) -> Block:
    tokens, endings, rows, before = [], [], [], 0
    for chunk in column.chunks:
        for part in slices(chunk):
            found = words(part)
            counts = np.diff(found.rows)
            row = np.repeat(np.arange(part.rows), counts)
            token = np.full(len(row) + part.rows, _END, np.uint64)
            token[np.arange(len(row)) + row] = found.hashes
            last = _LOWER[part.data[found.ends - 1]]
            second = np.where(found.ends - found.starts > 1, _LOWER[part.data[np.maximum(found.ends - 2, 0)]], 32)
            ending = np.zeros(len(token), np.uint64)
            ending[np.arange(len(row)) + row] = second.astype(np.uint64) << np.uint64(8) | last
            tokens.append(token)
            endings.append(ending)
            rows.append(np.repeat(np.arange(part.rows), counts + 1) + before + part.first)
        before += len(chunk)
    rows = np.concatenate(rows)
    distinct, first, word = np.unique(np.concatenate(tokens), return_index=True, return_inverse=True)
    contexts = np.append((distinct & np.uint64(0xFFFFFFFF)) << np.uint64(16) | np.concatenate(endings)[first], np.uint64(0))
    order = np.argsort(contexts)
    place = np.argsort(order)
    previous = np.full(len(word), place[-1])
    previous[1:] = np.where(rows[1:] == rows[:-1], place[word[:-1]], place[-1])
    pairs, own = np.unique(word << 32 | previous, return_inverse=True)
    return Block(distinct, contexts[order], pairs, own, rows)


def _requester(shards: int) -> Callable:
    """What a block asks and teaches each shard: its words, their contexts and the counts in training texts."""
    def request(zipped: pa.Table) -> pa.Table:
        table = _unzipped(zipped)
        block = read_block(table["text"])
        learn = table["learn"].to_numpy()[block.rows]
        counts = np.bincount(block.tokens[learn], minlength=len(block.pairs)).astype(np.uint32)
        # Words are sorted, so each shard owns a stretch of them.
        cuts = np.searchsorted(_owner(block.words >> np.uint64(32), shards), np.arange(shards + 1, dtype=np.uint64))
        word = block.pairs >> 32
        pair_cuts, sizes = np.searchsorted(word, cuts), np.bincount(word, minlength=len(block.words)).astype(np.uint32)
        contexts = block.contexts[block.pairs & 0xFFFFFFFF]
        hashes, endings = (contexts >> np.uint64(16)).astype(np.uint32), (contexts & np.uint64(0xFFFF)).astype(np.uint16)
        used = np.flatnonzero(np.diff(cuts))

        def cut(x: np.ndarray, at: np.ndarray, form: Callable = _packed) -> list[bytes]:
            return [form(x[at[s]:at[s + 1]]) for s in used]

        return pa.table({"block": np.full(len(used), zipped["block"][0].as_py()), "shard": used,
                         "n_words": np.diff(cuts)[used], "n_pairs": np.diff(pair_cuts)[used], "words": cut(block.words, cuts, _packed_steps),
                         "sizes": cut(sizes, cuts), "hashes": cut(hashes, pair_cuts, _packed_steps), "endings": cut(endings, pair_cuts),
                         "counts": cut(counts, pair_cuts)})
    return request


class Shard(NamedTuple):
    """All that was asked of a shard, merged: pairs of word and context with their training counts."""

    number: int
    asked: list[tuple]
    words: np.ndarray     # index of each asked word, request after request
    pairs: np.ndarray     # index of each asked pair
    contexts: np.ndarray  # sorted
    word: np.ndarray      # of each distinct pair
    context: np.ndarray
    counts: np.ndarray


def _read_shard(table: pa.Table) -> Shard:
    rows = table.sort_by("block").to_pylist()
    asked = [(r["block"], r["n_words"], r["n_pairs"]) for r in rows]
    hashes = np.concatenate([_unpacked_steps(r["words"], n, np.uint64) for r, (_, n, _) in zip(rows, asked)])
    sizes = np.concatenate([_unpacked(r["sizes"], n, np.uint32) for r, (_, n, _) in zip(rows, asked)])
    contexts = np.concatenate([_unpacked_steps(r["hashes"], n, np.uint32) for r, (*_, n) in zip(rows, asked)]).astype(np.uint64) << np.uint64(16)
    contexts |= np.concatenate([_unpacked(r["endings"], n, np.uint16) for r, (*_, n) in zip(rows, asked)])
    counts = np.concatenate([_unpacked(r["counts"], n, np.uint32) for r, (*_, n) in zip(rows, asked)])
    _, word = np.unique(hashes, return_inverse=True)
    known, context = np.unique(contexts, return_inverse=True)
    pairs, own = np.unique(np.repeat(word, sizes) << 32 | context, return_inverse=True)
    return Shard(rows[0]["shard"], asked, word, own, known, pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(own, counts, len(pairs)).astype(np.int64))


class Level(NamedTuple):
    """Totals of the restaurants of one level: customers, tables, and the discount of a table."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float

    def predict(self, room: np.ndarray, own: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Probability of a word in restaurant ``room`` where it has ``own`` customers at ``tables`` tables."""
        new = (STRENGTH + self.discount * self.tables[room]) * parent
        return (own - self.discount * tables + new) / (STRENGTH + self.customers[room])

    def seat(self, room: np.ndarray, own: np.ndarray, parent: np.ndarray, old: tuple | None, rng: np.random.Generator) -> tuple:
        """Draw anew at how many tables each word's customers sit, given all others' seats.

        Customers come in one by one and take an occupied table or a new one; past
        the eighth they come in small parties. The draw replaces the old seating by
        the Metropolis rule, which makes it one of the seating's own distribution.
        """
        open_ = (STRENGTH + self.discount * self.tables[room]) * parent
        tables, weight = np.minimum(own, 1), np.zeros(len(own))
        todo, seated = np.flatnonzero(own > 1), 1
        while len(todo):
            party = np.minimum(max(1, seated // 8), own[todo] - seated)
            whole = open_[todo] + seated - self.discount * tables[todo]
            tables[todo] += rng.binomial(party, np.clip(open_[todo] / whole, 0, 1))
            weight[todo] += party * np.log(whole)
            seated += max(1, seated // 8)
            todo = todo[own[todo] > seated]
        if old is None:
            return tables, weight
        keep = np.log(rng.random(len(own))) >= weight - old[1]
        return np.where(keep, old[0], tables), np.where(keep, old[1], weight)


class Floor(NamedTuple):
    """Where the words of one level are served, and which entry of the next level each is sent on to."""

    room: np.ndarray
    up: np.ndarray | None


def _floors(shard: Shard) -> list[Floor]:
    """From the contexts' own restaurants to the root, which has every word once."""
    room, word, ending, floors = shard.context, shard.word, (shard.contexts & np.uint64(0xFFFF)).astype(np.int64)[shard.context], []
    for bits in ENDINGS:
        codes, up = np.unique(word << bits | ending & (1 << bits) - 1, return_inverse=True)
        floors.append(Floor(room, up))
        word, ending = codes >> bits, codes & (1 << bits) - 1
        room = ending
    return [*floors, Floor(room, None)]


def _levels(common: np.ndarray, totals: pa.Table) -> list[Level]:
    """Totals of a shard's contexts and of the restaurants that all shards share, up to the root."""
    parts = totals.sort_by("part")
    own = [np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in parts[c]]).astype(float) for c in ("customers", "tables")]
    shared = [common[:, a:b] for a, b in zip(_PLACES, _PLACES[1:])]
    levels = []
    for customers, tables, ones, twos in (shared[-1], *shared[:-1]):
        discount = float(np.clip(ones.sum() / max(ones.sum() + 2 * twos.sum(), 1), 0.05, 0.95))
        levels.append(Level(customers, tables, discount))
    return [Level(*own, levels[0].discount), *levels[1:]]


def _parts(shard: Shard, shards: int, floors: list[Floor], own: list[np.ndarray], tables: list[np.ndarray]) -> pa.Table:
    """This shard's part in the totals of every restaurant, cut by the shards that sum them."""
    common = np.zeros((4, _PLACES[-1] + 1), np.int64)
    rooms = [np.zeros(len(own[0]), int), *[f.room for f in floors[1:]]]
    for room, a, customers, seats in zip(rooms, (_PLACES[-2], *_PLACES), own, tables):
        for i, w in enumerate((customers, seats, customers == 1, customers == 2)):
            sums = np.bincount(room, w)
            common[i, a:a + len(sums)] = sums
    common[0, -1] = np.count_nonzero(own[-1])
    hashes, endings = (shard.contexts >> np.uint64(16)).astype(np.uint32), (shard.contexts & np.uint64(0xFFFF)).astype(np.uint16)
    cuts = np.searchsorted(_owner(shard.contexts >> np.uint64(16), shards), np.arange(shards + 1, dtype=np.uint64))
    sums = [np.bincount(floors[0].room, w, len(hashes)).astype(np.uint32) for w in (own[0], tables[0])]

    def cut(x: np.ndarray, form: Callable = _packed) -> list[bytes]:
        return [form(x[a:b]) for a, b in zip(cuts, cuts[1:])]

    return pa.table({"shard": np.full(shards, shard.number), "part": np.arange(shards), "n": np.diff(cuts), "hashes": cut(hashes, _packed_steps), "endings": cut(endings),
                     "customers": cut(sums[0]), "tables": cut(sums[1]), "common": [_packed(x) for x in np.array_split(common, shards, axis=1)]})


def _summer(shards: int) -> Callable:
    """Sums the parts of some restaurants' totals, and answers each shard in the order in which it sent them."""
    widths = [len(x) for x in np.array_split(np.arange(_PLACES[-1] + 1), shards)]

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [r["n"] for r in rows]
        contexts = np.concatenate([_unpacked_steps(r["hashes"], n, np.uint32) for r, n in zip(rows, sizes)]).astype(np.uint64) << np.uint64(16)
        contexts |= np.concatenate([_unpacked(r["endings"], n, np.uint16) for r, n in zip(rows, sizes)])
        _, own = np.unique(contexts, return_inverse=True)
        cuts, out = np.cumsum([0, *sizes]), {}
        for c in ("customers", "tables"):
            sums = np.bincount(own, np.concatenate([_unpacked(r[c], n, np.uint32) for r, n in zip(rows, sizes)])).astype(np.uint32)[own]
            out[c] = [sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        common = sum(_unpacked(r["common"], 4 * widths[r["part"]], np.int64) for r in rows)
        return pa.table({"shard": table["shard"], "part": table["part"], **out,
                         "common": pa.array([common.tobytes(), *[None] * (len(rows) - 1)], pa.binary())})
    return total


def _sampler(shards: int, common: np.ndarray | None, sweeps: int, answer: bool) -> Callable:
    """Gibbs sampling in one shard; without totals every word has one table in each restaurant."""
    def sample(requests: pa.Table, totals: pa.Table | None = None) -> pa.Table:
        shard = _read_shard(requests)
        floors = _floors(shard)
        rng = np.random.default_rng(shard.number)
        own, tables, seats, kept = [shard.counts], [], None, np.zeros(len(shard.word))
        for floor in floors:
            tables.append(np.minimum(own[-1], 1))
            if floor.up is not None:
                own.append(np.bincount(floor.up, tables[-1]).astype(np.int64))
        if totals is not None:
            levels = _levels(common, totals)
            base = np.full(len(own[-1]), 1 / (common[0, -1] + 1))

            def above() -> list[np.ndarray]:
                """What each level expects of its words before it looks at its own customers."""
                expected = [base]
                for i in range(len(floors) - 1, 0, -1):
                    expected.append(levels[i].predict(floors[i].room, own[i], tables[i], expected[-1])[floors[i - 1].up])
                return expected[::-1]

            for sweep in range(sweeps):
                for i, (level, floor, expected) in enumerate(zip(levels, floors, above())):
                    # What a parent serves changes in every sweep, so its old seating no longer stands.
                    found = level.seat(floor.room, own[i], expected, None if i else seats, rng)
                    seats, tables[i] = seats if i else found, found[0]
                    if floor.up is not None:
                        own[i + 1] = np.bincount(floor.up, tables[i]).astype(np.int64)
                if answer and sweep >= BURN_IN:
                    kept += levels[0].predict(floors[0].room, own[0], tables[0], above()[0]) / (sweeps - BURN_IN)
        if not answer:
            return _parts(shard, shards, floors, own, tables)
        known = np.bincount(shard.word, shard.counts).astype(np.uint32)[shard.words]
        scores = np.log10(kept).astype(np.float32)[shard.pairs]
        at_word, at_pair = (np.cumsum([0, *[a[i] for a in shard.asked]]) for i in (1, 2))
        return pa.table({"block": [a[0] for a in shard.asked], "shard": [shard.number] * len(shard.asked),
                         "n_words": np.diff(at_word), "n_pairs": np.diff(at_pair),
                         "known": [_packed(known[a:b]) for a, b in zip(at_word, at_word[1:])],
                         "scores": [_packed(scores[a:b]) for a, b in zip(at_pair, at_pair[1:])]})
    return sample


def _summed(parts: DataFrame, shards: int) -> tuple[DataFrame, np.ndarray]:
    """The totals of each shard's contexts, and those that all shards share."""
    totals = checkpointed(parts.groupBy("part").applyInArrow(_summer(shards), _TOTALS))
    common = totals.where("common is not null").select("part", "common").collect()  # together one number for each shared restaurant
    pieces = [np.frombuffer(r["common"], np.int64).reshape(4, -1) for r in sorted(common)]
    return totals.drop("common"), np.concatenate(pieces or [np.zeros((4, _PLACES[-1] + 1))], axis=1).astype(float)


def score_documents(docs: DataFrame, learn: str) -> DataFrame:
    """Scores of each row of ``docs`` (``doc_id``, ``text``) by a model of the rows where ``learn`` holds.

    ``n_tokens`` counts words and one end per text, ``n_known`` those seen in
    training, ``train_tokens`` all training tokens. ``base_score`` is the text's
    log10 probability by smoothed word counts, ``score`` that by the model. NULL
    and empty texts are their end alone. Repeated rows are scored, and learned from,
    as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(learn), F.lit(False)).alias("learn")) \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def zipped(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "rows": [_zipped(table.drop_columns("block"))]})

    # Texts are needed twice; compressed together they take less disk than two shuffles of single texts.
    texts = dealt(rows.groupBy("block").applyInArrow(zipped, "block long, rows binary"), blocks, "block").groupBy("block")
    release_shuffles(spark)
    requests = dealt(texts.applyInArrow(_requester(blocks), _REQUEST), blocks, "shard")
    release_shuffles(spark)
    shards = requests.groupBy("shard")
    begin = _sampler(blocks, None, 0, False)
    totals, common = _summed(shards.applyInArrow(lambda asked: begin(asked), _PART), blocks)
    totals, common = _summed(shards.cogroup(totals.groupBy("shard")).applyInArrow(_sampler(blocks, common, BURN_IN, False), _PART), blocks)
    release_shuffles(spark)
    n_train, known = int(common[0, -2]), int(common[0, -1])
    answers = shards.cogroup(totals.groupBy("shard")).applyInArrow(_sampler(blocks, common, BURN_IN + SAMPLES, True), _ANSWER)

    def score(zipped: pa.Table, answer: pa.Table) -> pa.Table:
        table = _unzipped(zipped)
        block, n = read_block(table["text"]), table.num_rows
        parts = answer.sort_by("shard").to_pylist()
        counts = np.concatenate([_unpacked(r["known"], r["n_words"], np.uint32) for r in parts]).astype(float)
        scores = np.concatenate([_unpacked(r["scores"], r["n_pairs"], np.float32) for r in parts]).astype(float)
        base = np.log10((counts + 0.1) / (n_train + 0.1 * (known + 1)))
        word = block.pairs[block.tokens] >> 32
        return pa.table({"doc_id": table["doc_id"], "learn": table["learn"], "n_tokens": np.bincount(block.rows, minlength=n),
                         "n_known": np.bincount(block.rows, counts[word] > 0, n).astype(np.int64), "train_tokens": np.full(n, n_train),
                         "base_score": np.bincount(block.rows, base[word], n), "score": np.bincount(block.rows, scores[block.tokens], n)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def perplexity(scored: DataFrame) -> DataFrame:
    """Perplexity of the model over all scored texts, training texts and others apart."""
    return scored.groupBy("learn").agg(F.pow(F.lit(10.0), -F.sum("score") / F.sum("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from nine of ten folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", fold(F.col("doc_id"), 10).alias("fold"))
    return score_documents(docs, "fold != 0").withColumnRenamed("learn", "held_out").withColumn("held_out", ~F.col("held_out"))
