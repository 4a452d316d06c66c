"""Random projection forest for approximate maximum inner product search (MIPS) over one shard of vectors.

Each vector is augmented with an extra dimension so that all vectors have the same norm. This reduces MIPS to an angular
nearest neighbour search, which hyperplane trees support. Each node splits its vectors at the median of their
projections onto the line through two random members, so every tree is complete and is stored as arrays in heap order,
with the root at index 1.
"""

from collections.abc import Iterator

import numpy as np

_QUERY_BATCH_SIZE = 128


class ProjectionForest:
    """Approximate nearest neighbour index over `vectors`, which must be finite and non-zero."""

    def __init__(
        self,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> None:
        self.vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.points = (augmented / np.sqrt(squared_norms.max())).astype(np.float32)

        self.depth = ((len(vectors) - 1) // leaf_size).bit_length()
        self.width = 1 << self.depth
        self.normals = np.zeros((n_trees, self.width, self.points.shape[1]), np.float32)
        self.offsets = np.zeros((n_trees, self.width), np.float32)
        self.leaves = np.array([self._grow(tree_id, rng) for tree_id in range(n_trees)])

    def _grow(self, tree_id: int, rng: np.random.Generator) -> np.ndarray:
        points = self.points
        leaf_size = -(-len(self.points) // self.width)
        # Pad with a few duplicate vectors so that all leaves have the same size.
        members = np.resize(
            rng.permutation(len(points)).astype(np.int32), leaf_size * self.width
        )
        for level in range(self.depth):
            nodes = slice(1 << level, 2 << level)
            members = members.reshape(1 << level, -1)
            pivots = points[rng.permuted(members, axis=1)[:, :2]]
            normals = (
                pivots[:, 0] - pivots[:, 1] + rng.normal(0, 1e-9, pivots[:, 0].shape)
            )
            self.normals[tree_id, nodes] = normals / np.linalg.norm(
                normals, axis=1, keepdims=True
            )
            projections = (
                points.take(members, axis=0) @ self.normals[tree_id, nodes, :, None]
            )[..., 0]
            order = projections.argsort(axis=1)
            mid = members.shape[1] // 2
            self.offsets[tree_id, nodes] = np.take_along_axis(
                projections, order[:, mid - 1 : mid + 1], 1
            ).mean(axis=1)
            members = np.take_along_axis(members, order, 1)
        return members.reshape(self.width, -1)

    def search(self, queries: np.ndarray, k: int, rounds: int) -> Iterator[np.ndarray]:
        """Yield the row indices of each query's top `k` candidates by exact inner product, including ties."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            scaled = batch / np.abs(batch).max(axis=1, keepdims=True)
            directions = np.pad(
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
            ).astype("f4")
            for query, candidates in zip(
                batch, self._shortlists(directions, k, rounds), strict=True
            ):
                yield candidates[
                    _top_score_indices(self.vectors[candidates] @ query, k)
                ]

    def rounds_for_recall(
        self, sample_queries: np.ndarray, k: int, target_recall: float
    ) -> int:
        """Return the number of search rounds needed for recall@k on `sample_queries` to reach `target_recall`."""
        ground_truth = [
            _top_score_indices(self.vectors @ query, k) for query in sample_queries
        ]
        rounds = 1
        while rounds < self.width:
            hit_masks = map(
                np.isin, ground_truth, self.search(sample_queries, k, rounds)
            )
            if np.mean([hits.mean() for hits in hit_masks]) >= target_recall:
                break
            rounds += -(-rounds // 4)
        return min(rounds, self.width)

    def _shortlists(
        self, directions: np.ndarray, k: int, rounds: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` candidates, plus any within float32 rounding error of the k-th best score."""
        visited = self._candidates(directions, rounds)
        visited[np.count_nonzero(visited, axis=1) < k] = True
        # Candidates overlap across queries, so fetch them once and score them in a single matrix multiplication.
        batch_candidates = np.flatnonzero(visited.any(axis=0))
        batch_scores = directions @ self.points.take(batch_candidates, axis=0).T
        tolerance = 4 * directions.shape[1] * np.finfo(np.float32).eps
        for scores, is_candidate in zip(
            batch_scores, visited.take(batch_candidates, axis=1), strict=True
        ):
            indices = np.flatnonzero(is_candidate)
            yield batch_candidates[
                indices[_top_score_indices(scores[indices], k, tolerance)]
            ]

    def _candidates(self, directions: np.ndarray, rounds: int) -> np.ndarray:
        """Return a boolean mask per query that marks the vectors in the leaves it visits.

        Each query has one priority queue shared by all trees. A node's cost is the sum of the squared margins of the
        hyperplanes crossed to reach it. Each round pops as many nodes as there are trees, descends from each to the
        leaf on the query's side, and pushes the sibling nodes along the path.
        """
        n_trees = len(self.leaves)
        width = self.width
        normals = self.normals.reshape(-1, directions.shape[1])
        # Queue entries encode a node as tree index * 2 * width + its heap index within that tree.
        queue = np.tile(np.arange(n_trees) * 2 * width + 1, (len(directions), 1))
        visited_leaves = []
        # Short paths are padded with a leaf of infinite cost, which is popped only once a whole tree has been visited.
        padding = _entries(np.float32([np.inf]), width)
        for rounds_left in range(rounds, 0, -1):
            pops_left = rounds_left * n_trees
            queue = _partition_smallest(
                _partition_smallest(queue, pops_left)[:, :pops_left], n_trees
            )
            popped = queue[:, :n_trees].ravel()
            pushed = np.full((len(directions) * n_trees, self.depth), padding)
            costs, (tree_ids, nodes) = (popped >> 32).astype(np.int32).view(
                "f4"
            ), np.divmod(popped % 2**32, 2 * width)
            for step in range(self.depth):
                active = np.flatnonzero(nodes < width)
                tree_offsets = tree_ids[active] * width
                parents = nodes[active]
                rows = tree_offsets + parents
                margins = np.einsum(
                    "ij,ij->i",
                    normals.take(rows, axis=0),
                    directions.take(active // n_trees, axis=0),
                )
                margins -= self.offsets.take(rows)
                nodes[active] = near_children = 2 * parents + (margins > 0)
                pushed[active, step] = _entries(
                    costs[active] + margins**2, 2 * tree_offsets + (near_children ^ 1)
                )
            visited_leaves.append(
                (tree_ids * width + nodes - width).reshape(len(directions), -1)
            )
            queue = np.hstack([queue[:, n_trees:], pushed.reshape(len(directions), -1)])

        leaves = self.leaves.reshape(n_trees * width, -1)
        visited = np.zeros((len(directions), len(self.points)), bool)
        for is_visited, query_leaves in zip(
            visited, np.hstack(visited_leaves), strict=True
        ):
            is_visited.put(leaves.take(query_leaves, axis=0), True)
        return visited


def _entries(costs: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    # Non-negative floats sort like their bit patterns, so packing the cost into the high 32 bits orders the queue.
    return costs.view(np.int32).astype(np.int64) << 32 | nodes


def _partition_smallest(queue: np.ndarray, k: int) -> np.ndarray:
    """Partition each row so that its `k` smallest entries come first, in any order."""
    return np.partition(queue, k) if k < queue.shape[1] else queue


def _top_score_indices(scores: np.ndarray, k: int, tolerance: float = 0) -> np.ndarray:
    rank = min(k, len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -rank)[-rank] - tolerance)
