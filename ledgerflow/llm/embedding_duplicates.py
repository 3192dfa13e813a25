"""Groups of near-equal embeddings, found through small-world graphs.

Equal vectors count once. The distinct ones are dealt to cells by the nearest of some
centres, large cells in parts, and each part has a graph of its own whose search width
is audited. A vector visits the graphs of its own cell and of those whose centres are
almost as near; how much farther a centre may be is audited too. So the work grows
little faster than the number of vectors. Each hit is checked in double precision, and
a task returns link counts and one link from each vector to its group, so a large group
never becomes a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.hot_keys import looked_up
from ledgerflow.llm.small_world import WIDTH, SmallWorld, turned_away
from ledgerflow.session import checkpointed

COSINE = 0.9
#: The most vectors of a graph, about, and the most visitors that search it in one task.
SHARD_VECTORS = 8192
VISITORS = 32768
#: Centres are fitted on about so many vectors. This share of near pairs must meet, as probes tell.
SAMPLE = 16384
MEET = 0.998

_SAME = ["hash_1", "hash_2"]


def _unit_vectors(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors of length 1 in double precision, one a row; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Centres(NamedTuple):
    """Unit vectors that cells gather around, and by how much the cosine of one that is visited may fall behind the best."""

    vectors: np.ndarray
    margin: float

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        width = min(vectors.shape[1], self.vectors.shape[1])
        return vectors[:, :width] @ self.vectors[:, :width].T


def fit_centres(sample: np.ndarray, count: int, least: float, seed: int = 3) -> Centres:
    """``count`` centres by spherical k-means, with the margin at which vectors just similar enough still meet.

    Two vectors meet if either visits the other's cell.
    """
    rng = np.random.default_rng(seed)
    sample = rng.permutation(sample)
    centres = Centres(sample[:count].copy(), 0.0)
    for _ in range(8):
        cell = centres.scores(sample).argmax(1)
        order = np.argsort(cell, kind="stable")
        used, first = np.unique(cell[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres.vectors[used] = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres.vectors[used])
    own = sample[:4096]
    scores = [centres.scores(x) for x in (own, turned_away(own, least, rng))]
    cells = [x.argmax(1) for x in scores]
    behind = [x.max(1) - x[np.arange(len(x)), other] for x, other in zip(scores, cells[::-1])]
    return centres._replace(margin=float(np.quantile(np.minimum(*behind), MEET)) + 1e-9)


def _placed(centres: Centres):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's own cell and, in order, all that it visits."""
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                scores = centres.scores(_unit_vectors(pa.chunked_array([part["embedding"]])))
                row, cell = np.nonzero(scores >= scores.max(1, keepdims=True) - centres.margin)
                visits = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(scores) + 1)).astype(np.int32), cell.astype(np.int32))
                yield pa.RecordBatch.from_arrays([part["node"], part["copies"], part["embedding"], pa.array(scores.argmax(1).astype(np.int32)), visits],
                                                 ["node", "copies", "embedding", "cell", "visits"])

    return place


def _graph(least: float):
    def build(rows: pa.Table) -> pa.Table:
        """The part's vectors in the graph's order, each with its links in all layers."""
        rows = rows.take(np.random.default_rng(5).permutation(np.argsort(rows["node"].to_numpy())))
        graph = SmallWorld(_unit_vectors(rows["embedding"]))
        links = [b"".join(layer[i].tobytes() for layer in graph.layers if i < len(layer)) for i in range(rows.num_rows)]
        return rows.append_column("place", pa.array(range(rows.num_rows), pa.int64())) \
            .append_column("beam", pa.array([graph.audited_beam(least)] * rows.num_rows, pa.int64())).append_column("links", pa.array(links))

    return build


def _stored_graph(rows: pa.Table, vectors: np.ndarray) -> SmallWorld:
    links = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, WIDTH) for x in rows["links"]]
    return SmallWorld(vectors, [np.stack([x[layer] for x in links if len(x) > layer]) for layer in range(len(links[0]))])


def _groups(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a matrix of links."""
    open_, out = linked.any(1), []
    for start in np.flatnonzero(open_):
        if open_[start]:
            rows, columns = np.zeros(len(linked), bool), np.zeros(linked.shape[1], bool)
            new = np.array([start])
            while len(new):
                rows[new] = True
                more = linked[new].any(0) & ~columns
                columns |= more
                new = np.flatnonzero(linked[:, more].any(1) & ~rows)
            open_ &= ~rows
            out.append((np.flatnonzero(rows), np.flatnonzero(columns)))
    return out


def _linked(graph: SmallWorld, stored: np.ndarray, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Which queries are near which of the graph's vectors, by their cosine in double precision."""
    linked = np.zeros((len(queries), len(stored)), bool)
    for row, hit in graph.near(queries, least, beam):
        for i in range(0, len(row), 65536):
            r, h = row[i:i + 65536], hit[i:i + 65536]
            linked[r, h] = np.einsum("ij,ij->i", queries[r], stored[h]) >= least
    return linked


def _meeting(least: float):
    def search(residents: pa.Table, visitors: pa.Table) -> pa.Table:
        """Links of a graph's vectors with their visitors and, in its first task, with each other."""
        out = [(np.zeros(0, np.int64),) * 3]
        if residents.num_rows:
            residents = residents.sort_by("place")
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 1 for t in (residents, visitors))
            stored = _unit_vectors(residents["embedding"], width)
            graph, beam, cell = _stored_graph(residents, stored), residents["beam"][0].as_py(), residents["cell"][0].as_py()
            nodes, copies = residents["node"].to_numpy(), residents["copies"].to_numpy()

            def report(linked: np.ndarray, others: np.ndarray, weights: np.ndarray) -> None:
                """Count the links of ``others`` (rows) with residents (columns), and tie each group to one of its nodes."""
                out.append((others, np.concatenate([linked[i:i + 512] @ copies for i in range(0, len(linked), 512)]), others))
                if others is not nodes:
                    out.append((nodes, sum(weights[i:i + 512] @ linked[i:i + 512] for i in range(0, len(linked), 512)), nodes))
                for rows, columns in _groups(linked):
                    for members in (others[rows], nodes[columns]):
                        out.append((members, np.zeros(len(members), np.int64), np.full(len(members), others[rows[0]])))

            if residents["block"][0].as_py() == 0:
                linked = _linked(graph, stored, stored, least, beam)
                linked |= linked.T.copy()
                np.fill_diagonal(linked, False)
                report(linked, nodes, copies)
            lists = residents["visits"].combine_chunks()
            visited = np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            for start in range(0, visitors.num_rows, 2048):
                part = visitors.slice(start, 2048)
                linked = _linked(graph, stored, _unit_vectors(part["embedding"], width), least, beam)
                # If both visit each other's cell, the pair counts where the visitor's cell is the smaller one.
                home = part["home"].to_numpy()
                for other in np.unique(home[linked.any(1) & (home > cell)]):
                    linked[np.ix_(home == other, visited[0][visited[1] == other])] = False
                if linked.any():
                    report(linked, part["node"].to_numpy(), part["copies"].to_numpy())
        node, links, group = (np.concatenate(x) for x in zip(*out))
        used = (links > 0) | (node != group)
        return pa.table([node[used], links[used].astype(np.int64), group[used]], ["node", "links", "head"])

    return search


def _found_links(distinct: DataFrame, least: float) -> DataFrame:
    """``links`` of each ``node`` by the task that found them, and ``head``, a node of its group there."""
    kind = distinct.schema["embedding"].dataType.simpleString()
    count = distinct.count()
    sample = distinct.where(F.pmod("hash_1", F.lit(max(count, 1))) < SAMPLE).select("embedding").toArrow()["embedding"]
    cells = min(-(-2 * count // SHARD_VECTORS), len(sample))
    centres = fit_centres(_unit_vectors(sample), cells, least) if count else Centres(np.ones((1, 1)), 0.0)
    row = f"node long, copies long, embedding {kind}, cell int, visits array<int>"
    placed = checkpointed(distinct.select("node", "copies", "embedding").mapInArrow(_placed(centres), row))
    visits = placed.select(F.col("cell").alias("home"), F.explode("visits").alias("cell"))
    sizes = F.broadcast(checkpointed(visits.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / SHARD_VECTORS).alias("parts"), F.ceil(F.count(F.lit(1)) / VISITORS).alias("blocks")).where("parts > 0")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    graphs = checkpointed(placed.join(sizes, "cell").select("cell", part, "blocks", "node", "copies", "embedding", "visits").groupBy("cell", "part").applyInArrow(
        _graph(least), f"cell int, part long, blocks long, node long, copies long, embedding {kind}, visits array<int>, place long, beam long, links binary"))
    residents = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    homes = placed.join(sizes, "cell").select(F.col("cell").alias("home"), part.alias("home_part"), "node", "copies", "embedding", F.explode("visits").alias("cell"))
    visitors = homes.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .where("home != cell or part > home_part").select("cell", "part", "block", "home", "node", "copies", "embedding")
    task = ["cell", "part", "block"]
    return checkpointed(residents.groupBy(*task).cogroup(visitors.groupBy(*task)).applyInArrow(_meeting(least), "node long, links long, head long"))


def link_near_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``vectors``.

    Vectors are linked if their cosine is at least ``least``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id that links
    reach, and the row with that id is kept. Vectors that are NULL, empty or zero, or hold
    NULL or non-finite components, link with nothing, nor do rows without an id.
    Repeated rows count each. Shorter vectors count as ending in zeros. Other columns
    are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("embedding")).alias("embedding"))
    named = rows.withColumns({h: F.when(F.col("embedding").isNotNull(), F.xxhash64(F.lit(i), "embedding")) for i, h in enumerate(_SAME)})
    distinct = checkpointed(named.where("embedding is not null").groupBy(*_SAME).agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()))
    found = _found_links(distinct, least)
    groups = components(found.select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("id", "node")
    linked = distinct.drop("embedding").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("uses"))
    classes = looked_up(linked, names, ["component"], "uses").select(
        *_SAME, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.col("copies").alias("uses"))
    answered = looked_up(named.where("embedding is not null").drop("embedding"), classes, _SAME, "uses")
    alone = named.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return answered.select(alone.columns).unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return link_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
