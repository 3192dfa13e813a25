"""The trie of common beginnings of conversations, with what sharing them would save.

A node is known by the chained digest of its turns. Its first conversation (the
one with the smallest id) brings its figures into that conversation's shard. There
the distinct digests get slots from a minimal perfect hash, figures are scattered
into arrays by slot and summed towards the root through the parents' slots. A node
that several shards reach gets the sum of what each found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hot_keys import looked_up
from ledgerflow.llm.words import mixed
from ledgerflow.session import checkpointed

SHARD_ROWS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

_ROOT = bytes(16)
_KEY = ["high", "low"]
_ABOVE = ["high_above", "low_above"]
_BATCH = 1 << 14


class Slots:
    """A minimal perfect hash: each of ``n`` distinct 128-bit keys has its own slot below ``n``.

    Keys alone in their place of a table get it; the others try a further table.
    Keys are kept by slot, so a key that isn't in the set is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        used = 0
        while len(keys):
            places = self._places(keys, len(self.tables), len(keys) + 1)
            alone = np.bincount(places, minlength=len(keys) + 1) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.tables.append(slots)
            own = slots[places]
            self.keys[own[own >= 0]] = keys[own >= 0]
            keys, used = keys[own < 0], used + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(turn))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for a key that isn't in the set."""
        found = np.full(len(keys), -1)
        for turn, slots in enumerate(self.tables):
            open_ = np.flatnonzero(found < 0)
            found[open_] = slots[self._places(keys[open_], turn, len(slots))]
        known = np.flatnonzero(found >= 0)
        found[known[(self.keys[found[known]] != keys[known]).any(1)]] = -1
        return found


def _longs(digests: list[bytes]) -> list[pa.Array]:
    return [pa.array(side) for side in np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each beginning of each conversation, from turns in order; NULL digests are no turns."""
    names = ["conv_id", "depth", "words", "ends", *_KEY, *_ABOVE]
    rows: list[list] = []
    for batch in batches:
        for conv, digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if not rows or rows[-1][0] != conv:
                rows.append([conv, 0, 0, 1, _ROOT, _ROOT])
            if digest is not None:
                last = rows[-1]
                last[3] = 0
                rows.append([conv, last[1] + 1, words, 1, hashlib.sha256(last[4] + digest).digest()[:16], last[4]])
            if len(rows) > _BATCH:
                yield _table(rows[:-1], names)
                rows = rows[-1:]
    if rows:
        yield _table(rows, names)


def _table(rows: list[list], names: list[str]) -> pa.RecordBatch:
    *numbers, own, above = zip(*rows)
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), *_longs(own), *_longs(above)], names)


def _shard_totals(rows: pa.Table) -> pa.Table:
    """What the shard's own nodes add to each node that it knows: children, leaves and saved tokens."""
    keys, above = (np.stack([rows[c].to_numpy() for c in names], 1).view(np.uint64) for names in (_KEY, _ABOVE))
    depth, owned, leaf, saved = (rows[c].to_numpy() for c in ("depth", "owned", "leaf", "saved"))
    first = np.unique(keys.view([("high", np.uint64), ("low", np.uint64)]).ravel(), return_index=True)[1]
    slots = Slots(keys[first])
    sums = np.zeros((len(first), 3), np.int64)
    parents, depths = np.full(len(first), -1), np.zeros(len(first), np.int64)
    own = slots.find(keys[first])
    depths[own] = depth[first]
    parents[own] = np.where(depth[first] > 0, slots.find(above[first]), -1)
    new = np.flatnonzero(owned)
    at = slots.find(keys[new])
    sums[at, 1], sums[at, 2] = leaf[new], saved[new]
    below = at[depths[at] > 0]
    np.add.at(sums[:, 0], parents[below], 1)
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        if depths[level[0]] > 0:
            np.add.at(sums[:, 1:], parents[level], sums[level, 1:])
    used = sums.any(1)
    return pa.table([*slots.keys[used].view(np.int64).T.copy(), *sums[used].T.copy()], [*_KEY, "n_children", "n_leaves", "saved_tokens"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the sorted ids of a node as comma-joined text."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in _KEY], 1)
        ids = batch.column("conv_id").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(ids)]]) if len(ids) else np.zeros(1, int)
        first = cuts[:-1]
        text = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, cuts[1:])]
        yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in keys[first].T.copy()), pa.array(ids[first]), pa.array(text, pa.string())],
                                         [*_KEY, "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, from its runs in order."""
    names = [*_KEY, "ends_sha256"]
    key, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids"))):
            if (high, low) == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (high, low), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], names)


def _ending_digests(prefixes: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ids that end at each node, ids of one node sorted by many tasks."""
    order = [*_KEY, "conv_id"]
    partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = prefixes.where("ends = 1").select(order).repartitionByRange(partitions, *order).sortWithinPartitions(order) \
        .mapInArrow(_joined_ids, "high long, low long, conv_id long, ids string")
    return runs.repartition(partitions, *_KEY).sortWithinPartitions(order).mapInArrow(_digests, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn``, NULL
    first, equal ones in a fixed order, so a repeated row is a repeated turn. NULL in
    ``role`` or ``text`` counts as empty; rows without a ``conv_id`` and further columns
    are ignored. ``conversations`` may name more conversations by ``conv_id``, which
    then count even without turns.

    A node has ``conv_id`` (its smallest member) and ``depth`` (its number of turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children from here on), ``saved_tokens`` (words that its subtree's turns would not
    repeat if each node were stored once) and ``ends_sha256`` of the comma-joined ids of
    the members that end here. One conversation's turns pass through one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    prefixes = checkpointed(rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(
        _prefixes, "conv_id long, depth long, words long, ends long, high long, low long, high_above long, low_above long"))
    nodes = checkpointed(prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.sum("ends").alias("ends"),
        F.min("words").alias("words"), *[F.min(c).alias(c) for c in _ABOVE]))
    shards = -(-prefixes.count() // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    own = nodes.select(shard, *_KEY, *_ABOVE, "depth", F.lit(True).alias("owned"), (F.col("n_convs") == F.col("ends")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    paths = prefixes.select(shard, *_KEY, *_ABOVE, "depth", F.lit(False).alias("owned"), F.lit(0).cast("long").alias("leaf"),
                            F.lit(0).cast("long").alias("saved"))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    totals = own.unionByName(paths).groupBy("shard").applyInArrow(_shard_totals, "high long, low long, n_children long, n_leaves long, saved_tokens long") \
        .groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in sums])
    parents = nodes.select(*[F.col(a).alias(b) for a, b in zip(_KEY, _ABOVE)], F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("uses"))
    placed = looked_up(nodes.where("depth > 0").drop("ends", "words"), parents, _ABOVE, "uses") \
        .unionByName(nodes.where("depth = 0").drop("ends", "words"), allowMissingColumns=True)
    return placed.join(totals, _KEY, "left").join(_ending_digests(prefixes), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums],
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
