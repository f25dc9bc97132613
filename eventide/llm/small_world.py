"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Each layer links its nodes to near but mutually distant neighbours; every layer holds about a sixteenth
of the nodes below it. A search walks down the layers and keeps a beam of the nearest nodes. Whole
blocks of queries walk in step, so that each step is one matrix operation.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BLOCK = 512
THINNING = 16


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 3, beam: int = 48):
        self.vectors = vectors
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(order)]
        while sizes[-1] > 2 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_layer(order[:size], len(self.layers) and sizes[sizes.index(size) + 1], beam)

    def _add_layer(self, nodes: np.ndarray, above: int, beam: int) -> None:
        """Insert ``nodes``, whose first ``above`` are the layer above, in blocks that at most double it."""
        links = np.full((len(self.vectors), DEGREE), -1, np.int32)
        done = min(len(nodes), above or 2 * THINNING)
        starts = self._descend(self.vectors[nodes], beam) if self.layers else None
        self._connect(links, nodes[:done], np.tile(nodes[:done], (done, 1)))
        while done < len(nodes):
            new = nodes[done: done + min(done, BLOCK)]
            found, _ = self._walk(links, self.vectors[new], starts[done: done + len(new)], beam)
            near = np.argsort(-(self.vectors[new] @ self.vectors[new].T), axis=1)[:, : beam // 2]
            self._connect(links, new, np.concatenate([found, new[near]], axis=1))
            done += len(new)
        self.layers.append(links)

    def _choose(self, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of each node's options, nearest first, each nearer to the node than to those chosen."""
        same = (options < 0) | (options == nodes[:, None])
        order = np.argsort(options, axis=1, kind="stable")
        ranked = np.take_along_axis(options, order, axis=1)
        repeat = np.zeros_like(same)
        np.put_along_axis(repeat, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)
        near = np.where(same | repeat, -np.inf, np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[options]))
        order = np.argsort(-near, axis=1)[:, : 2 * DEGREE]
        options, near = np.take_along_axis(options, order, axis=1), np.take_along_axis(near, order, axis=1)
        among = self.vectors[options] @ self.vectors[options].transpose(0, 2, 1)
        barred, chosen = ~np.isfinite(near), np.full((len(nodes), DEGREE), -1, np.int32)
        count = np.zeros(len(nodes), int)
        for k in range(options.shape[1]):
            take = np.flatnonzero(~barred[:, k] & (count < DEGREE))
            chosen[take, count[take]] = options[take, k]
            count[take] += 1
            barred[take] |= among[take, k] > near[take]
        return chosen

    def _connect(self, links: np.ndarray, nodes: np.ndarray, options: np.ndarray) -> None:
        links[nodes] = self._choose(nodes, options)
        source, target = np.repeat(nodes, DEGREE), links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, counts = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(ends), BLOCK):
            part = slice(start, start + BLOCK)
            width = min(int(counts[part].max()), 3 * DEGREE)
            at = first[part, None] + np.arange(width)
            back = np.where(np.arange(width) < counts[part, None], source[np.minimum(at, len(source) - 1)], -1)
            links[ends[part]] = self._choose(ends[part], np.concatenate([links[ends[part]], back], axis=1))

    def _walk(self, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found from ``starts``, nearest first, and their cosines; -1 where fewer."""
        count = len(queries)
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        ids = np.full((count, beam), -1, np.int64)
        near, spent = np.full((count, beam), -np.inf, self.vectors.dtype), np.ones((count, beam), bool)
        fresh, rows = starts.reshape(count, -1), np.arange(count)
        while True:
            known = seen[rows[:, None], fresh] | (fresh < 0)
            seen[rows[:, None], fresh] = True
            seen[:, -1] = False
            cosines = np.where(known, -np.inf, np.einsum("nd,nkd->nk", queries[rows], self.vectors[fresh]))
            all_ids, all_near = np.concatenate([ids[rows], fresh], axis=1), np.concatenate([near[rows], cosines], axis=1)
            all_spent = np.concatenate([spent[rows], known], axis=1)
            order = np.argsort(-all_near, axis=1)[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(all_ids, order, axis=1), np.take_along_axis(all_near, order, axis=1)
            spent[rows] = np.take_along_axis(all_spent, order, axis=1)
            rows = np.flatnonzero(~spent.all(axis=1))
            if not len(rows):
                return np.where(np.isfinite(near), ids, -1), near
            next_up = np.argsort(spent[rows], axis=1, kind="stable")[:, :3]
            unspent = ~np.take_along_axis(spent[rows], next_up, axis=1)
            spent[rows[:, None], next_up] = True
            fresh = np.where(unspent[:, :, None], links[ids[rows[:, None], next_up]], -1).reshape(len(rows), -1)

    def _descend(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each query a few nodes of the lowest layer so far to start the next one from."""
        return np.concatenate([self.search(queries[k: k + BLOCK], beam)[0][:, :4] for k in range(0, len(queries), BLOCK)])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        top = np.flatnonzero((self.layers[0] >= 0).any(axis=1))[:THINNING]
        starts = np.tile(top if len(top) else [0], (len(queries), 1))
        for links in self.layers[:-1]:
            starts = self._walk(links, queries, starts, 8)[0][:, :4]
        return self._walk(self.layers[-1], queries, starts, beam)
