"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once.

Vectors are stored in random order. The lowest layer links all of them, each layer
above only the first sixteenth of the one below. A search walks down from the
first vector and keeps the best ``beam`` vectors it has seen in each layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 24
SHRINK = 16
BUILD_BEAM = 32
QUERIES = 256
#: Shares of true neighbours that an audit must find, and how many queries it asks.
RECALL = 0.99
PROBES = 256


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    if ids.shape[1] > most:
        top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
    return ids, scores


def _side_by_side(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ragged pairs, sorted by row, as matrices of ``count`` rows that end in -1 and minus infinity."""
    sizes = np.bincount(rows, minlength=count)
    place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    out = np.full((count, sizes.max(initial=0)), -1), np.full((count, sizes.max(initial=0)), -np.inf, np.float32)
    out[0][rows, place], out[1][rows, place] = ids, scores
    return out


def turned_away(vectors: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors, each turned in a random direction until it is only just similar enough to what it was."""
    away = rng.normal(size=vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cosine = min(1.0, least + 0.005)
    return cosine * vectors + np.sqrt(1 - cosine**2) * away


class SmallWorld:
    """A graph over ``vectors`` (unit length, one a row); ``layers`` hold each vector's links, lowest first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.layers: list[np.ndarray] = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] >= SHRINK**2:
                sizes.append(sizes[-1] // SHRINK)
            self.layers = [np.full((n, WIDTH), -1, np.int32) for n in sizes]
            for layer in reversed(range(len(sizes))):
                self._link_layer(layer)

    def _link_layer(self, layer: int) -> None:
        """Insert the layer's vectors in batches that at most double it."""
        links, done = self.layers[layer], 1
        while done < len(links):
            new = np.arange(done, min(len(links), 2 * done, done + QUERIES))
            queries = self.vectors[new]
            entries = self._entries(queries, layer)
            ids, scores = self._search(layer, queries, np.where(entries < done, entries, 0), BUILD_BEAM)
            mates = queries @ queries.T
            np.fill_diagonal(mates, -np.inf)
            near = _best(np.tile(new, (len(new), 1)), mates, WIDTH)
            near[0][np.isinf(near[1])] = -1
            chosen = self._diverse(np.concatenate([ids, near[0]], 1), np.concatenate([scores, near[1]], 1))[:, :WIDTH // 2]
            links[new, :chosen.shape[1]] = chosen
            self._link_back(links, np.repeat(new, chosen.shape[1]), chosen.ravel())
            done = new[-1] + 1

    def _link_back(self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
        """Offer each target its sources as links; it keeps the best of old and new."""
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        at, row = np.unique(targets, return_inverse=True)
        old_row, old_place = np.nonzero(links[at] >= 0)
        pairs = np.unique(np.stack([np.concatenate([row, old_row]), np.concatenate([sources, links[at][old_row, old_place]])], 1), axis=0)
        scores = np.einsum("ij,ij->i", self.vectors[at[pairs[:, 0]]], self.vectors[pairs[:, 1]])
        chosen = self._diverse(*_best(*_side_by_side(pairs[:, 0], pairs[:, 1], scores, len(at)), 3 * WIDTH))[:, :WIDTH]
        links[at] = -1
        links[at[:, None], np.arange(chosen.shape[1])] = chosen

    def _diverse(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Candidates in order of use: first those closer to the row's own vector than to any taken before, then the rest."""
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        out = np.empty_like(ids)
        for start in range(0, len(ids), QUERIES):
            own, score = ids[start:start + QUERIES], scores[start:start + QUERIES]
            vectors = self.vectors[own]
            closer = vectors @ vectors.transpose(0, 2, 1) > score[:, :, None]
            taken = np.zeros(own.shape, bool)
            for j in range(own.shape[1]):
                taken[:, j] = (own[:, j] >= 0) & ~(closer[:, j] & taken).any(1)
            rank = np.argsort(np.where(own < 0, 2, ~taken), axis=1, kind="stable")
            out[start:start + QUERIES] = np.take_along_axis(own, rank, 1)
        return out

    def _entries(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Where to enter a layer: the best vector found in the layers above it."""
        at = np.zeros(len(queries), np.int64)
        for above in reversed(range(layer + 1, len(self.layers))):
            ids, scores = self._search(above, queries, at, 4)
            at = ids[np.arange(len(ids)), scores.argmax(1)]
        return at

    def _search(self, layer: int, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors that walks from ``entries`` meet, unordered, with their scores."""
        links, step = self.layers[layer], max(4, beam // 8)
        count, size = len(queries), len(links)
        seen, last = np.zeros(count * size, bool), np.zeros(count * size, np.int32)
        ids, scores, open_ = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32), np.zeros((count, beam), bool)
        rows, new = np.arange(count), entries
        while len(rows):
            seen[rows * size + new] = True
            active, row = np.unique(rows, return_inverse=True)
            found = _side_by_side(row, new, np.einsum("ij,ij->i", queries[rows], self.vectors[new]), len(active))
            all_scores = np.concatenate([scores[active], found[1]], 1)
            top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            scores[active] = np.take_along_axis(all_scores, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], found[0]], 1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], found[0] >= 0], 1), top, 1)
            active = np.flatnonzero(open_.any(1))
            waiting = np.where(open_[active], scores[active], -np.inf)
            pick = np.argpartition(-waiting, min(step, beam) - 1, axis=1)[:, :step]
            valid = np.take_along_axis(waiting, pick, 1) > -np.inf
            at = np.repeat(active, valid.sum(1))
            open_[at, pick[valid]] = False
            new = links[ids[at, pick[valid]]]
            rows, new = np.repeat(at, WIDTH)[new.ravel() >= 0], new[new >= 0]
            key = rows * size + new
            fresh = np.flatnonzero(~seen[key])
            last[key[fresh]] = fresh  # of a vector that is met twice in one step, one counts
            fresh = fresh[last[key[fresh]] == fresh]
            rows, new = rows[fresh], new[fresh]
        return ids, scores

    def near(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query row and vector with a score of about ``least`` or more.

        A beam that fills up with such vectors is widened, so that groups of any size are found.
        """
        queries = queries.astype(np.float32)
        waiting = [(np.arange(i, min(i + QUERIES, len(queries))), beam) for i in range(0, len(queries), QUERIES)]
        while waiting:
            rows, width = waiting.pop()
            width = min(width, len(self.vectors))
            ids, scores = self._search(0, queries[rows], self._entries(queries[rows], 0), width)
            hit = scores >= least - 1e-5
            full = hit.all(1) & (width < len(self.vectors))
            if full.any():
                waiting.append((rows[full], 4 * width))
            row, place = np.nonzero(hit & ~full[:, None])
            yield rows[row], ids[row, place]

    def audited_beam(self, least: float, seed: int = 11) -> int:
        """The narrowest beam, doubled from 16, that finds enough neighbours of probes.

        A probe is a stored vector turned away until it is only just similar enough.
        """
        rng = np.random.default_rng(seed)
        own = self.vectors[rng.integers(0, len(self.vectors), PROBES)].astype(float)
        probes = turned_away(own, least, rng).astype(np.float32)
        true = int((probes @ self.vectors.T >= least - 1e-5).sum())
        beam = 16
        while beam < len(self.vectors) and sum(len(rows) for rows, _ in self.near(probes, least, beam)) < RECALL * true:
            beam *= 2
        return beam
