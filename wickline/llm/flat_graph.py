"""Build and search the proximity graph for one shard of unit vectors."""

import numpy as np

from wickline.llm.arrays import lengths_to_offsets

_ROW_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 14
_KMEANS_ITERATIONS = 8


def fit_centroids(vectors: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Fit at most ``n_clusters`` unit-length centroids using spherical k-means."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.permutation(len(vectors))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.arange(len(centroids))[:, None]).astype(
            vectors.dtype
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of the rows nearest each k-means centroid, used as search entry points."""
    centroids = fit_centroids(vectors, int(np.sqrt(len(vectors))), seed=0)
    return np.unique((vectors @ centroids.T).argmax(axis=0))


def build_pruned_edges(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(sources, targets)``, sorted by source, with at most ``degree`` edges per source.

    A row's candidates are its nearest neighbours plus a few random rows. Robust pruning selects
    them nearest first, dropping any that is ``alpha`` times closer to an already selected
    neighbour than to the row.
    """
    rng = np.random.default_rng(0)
    n_nearest = min(3 * degree // 2, len(vectors))
    sources, targets = [], []
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        rows = np.arange(start, min(start + _ROW_BATCH_SIZE, len(vectors)))
        distances = 1 - vectors[rows] @ vectors.T
        nearest_idx = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
        random_idx = rng.integers(len(vectors), size=(len(rows), degree // 2))
        candidates = np.hstack([nearest_idx, random_idx])
        order = np.argsort(np.take_along_axis(distances, candidates, 1), axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, candidates, 1)
        pairwise_distances = 1 - vectors[candidates] @ vectors[candidates].transpose(
            0, 2, 1
        )
        occludes = alpha**2 * pairwise_distances <= distances[:, None, :]
        occludes |= candidates[:, :, None] == candidates[:, None, :]
        selected = candidates != rows[:, None]
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & occludes[:, i, i + 1 :])
        selected &= np.cumsum(selected, axis=1) <= degree
        sources.append(np.repeat(rows, selected.sum(axis=1)))
        targets.append(candidates[selected])
    return np.concatenate(sources), np.concatenate(targets)


def build_adjacency(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build adjacency lists of out-neighbours followed by in-neighbours, padded with ``n_nodes``."""
    edges = np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
    sources, targets = np.divmod(
        edges[np.sort(np.unique(edges, return_index=True)[1])], n_nodes
    )
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_nodes)
    adjacency = np.full((n_nodes, degrees.max(initial=1)), n_nodes)
    positions = np.arange(len(order)) - lengths_to_offsets(degrees)[sources[order]]
    adjacency[sources[order], positions] = targets[order]
    return adjacency


class RangeSearch:
    """Batched graph search for rows with cosine similarity >= ``min_similarity`` to each query."""

    def __init__(
        self,
        vectors: np.ndarray,
        adjacency: np.ndarray,
        queries: np.ndarray,
        min_similarity: float,
    ):
        self.vectors = vectors
        self.lists = adjacency
        self.queries = queries
        self.floor = min_similarity
        self.seen = np.zeros((len(queries), len(vectors) + 1), bool)
        self.seen[:, -1] = True
        self.found = np.zeros_like(self.seen)

    def run(
        self, entry_points: np.ndarray, beam_width: int, max_edges: int
    ) -> np.ndarray:
        """Search from each query's ``entry_points`` and return a (queries, rows) match mask."""
        self._descend(entry_points, beam_width, max_edges)
        self._expand()
        return self.found[:, :-1]

    def _descend(
        self, entry_points: np.ndarray, beam_width: int, max_edges: int
    ) -> None:
        """Run a greedy beam search until every node in the beam has been expanded.

        Each step follows up to ``max_edges`` edges from the best unexpanded node.
        """
        query_idx = np.arange(len(self.queries))
        nodes, scores = entry_points, self._visit(query_idx, entry_points)
        unexpanded = scores > -np.inf
        while len(query_idx):
            top_k = np.argsort(-scores, axis=1)[:, :beam_width]
            is_active = np.take_along_axis(unexpanded, top_k, 1).any(axis=1)
            query_idx, top_k = query_idx[is_active], top_k[is_active]
            nodes, scores, unexpanded = (
                np.take_along_axis(values[is_active], top_k, 1)
                for values in (nodes, scores, unexpanded)
            )
            next_idx = np.arange(len(query_idx)), unexpanded.argmax(axis=1)
            unexpanded[next_idx] = False
            neighbours = self.lists[nodes[next_idx], :max_edges]
            neighbour_scores = self._visit(query_idx, neighbours)
            nodes, scores = np.hstack([nodes, neighbours]), np.hstack(
                [scores, neighbour_scores]
            )
            unexpanded = np.hstack([unexpanded, neighbour_scores > -np.inf])

    def _expand(self) -> None:
        """Expand breadth-first along all edges of every matching node, with no beam limit."""
        frontier = self.found.copy()
        while frontier.any():
            query_idx, nodes = np.nonzero(frontier)
            reached = np.zeros_like(self.seen)
            for column in self.lists.T:
                has_edge = column[nodes] < len(self.vectors)
                query_idx = query_idx[has_edge]
                nodes = nodes[has_edge]
                reached[query_idx, column[nodes]] = True
            reached &= ~self.seen
            self._score(*np.nonzero(reached))
            frontier = reached & self.found

    def _visit(self, query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(~self.seen[query_idx[:, None], nodes])
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[rows, columns] = self._score(query_idx[rows], nodes[rows, columns])
        return scores

    def _score(self, query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            pairs = self.queries.take(query_idx[batch], 0), self.vectors.take(
                nodes[batch], 0
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        self.seen[query_idx, nodes] = True
        self.found[query_idx, nodes] = scores >= self.floor
        return scores
