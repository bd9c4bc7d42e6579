"""A vantage-point tree (Yianilos 1993) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto a sphere
with an extra coordinate (Bachrach et al. 2014). The nearest neighbour then has the largest product.

The tree is stored implicitly in the order of its points. Each node is an index range: the vantage
point, then the half of the remaining points within the node's radius, then the half outside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 64

# Conservative bounds on the rounding error of inner products and distances between unit vectors.
PRODUCT_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _product_to_distance(product: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * product, 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def build_tree_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts vectors in tree order, and the node radius at each index."""
    points = _augment_vectors(vectors)
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    nodes = [(0, len(vectors))]
    for start, end in nodes:
        if end - start > LEAF_SIZE:
            # Use the point farthest from the parent's vantage point, as extreme points split well.
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = _product_to_distance(points[others] @ points[vantage])
            distance_order = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end] = np.append(vantage, others[distance_order])
            radii[start] = distances[distance_order[middle - start - 1]]
            nodes += [(start + 1, middle), (middle, end)]
    return order, radii


class BatchSearch:
    """Top-k search of one tree for a batch of queries, using one matrix product per node.

    A subtree is pruned when ``factor`` times the triangle inequality's lower bound on its distance
    exceeds the distance to the query's current ``k``-th nearest neighbour.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self._points = _augment_vectors(vectors)
        self._radii = radii
        self._queries = _augment_queries(queries)
        self._factor = factor
        # Running top-k inner products per query, with the smallest in column 0.
        self._best = np.full((len(queries), k), -np.inf)
        self.comparisons = 0

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of each query's top k, including possible ties."""
        # Each query visits its own leaf first to get a bound for pruning the other subtrees.
        hits = [*self._walk(own_path=True), *self._walk(own_path=False)]
        queries, points, products = map(np.concatenate, zip(*hits))
        in_top_k = products >= self._best[queries, 0] - PRODUCT_TOLERANCE
        return queries[in_top_k], points[in_top_k]

    def _walk(self, own_path: bool) -> Iterator[tuple[np.ndarray, ...]]:
        # Track a lower bound on the distance to each subtree; it is negative on a query's own path.
        all_queries = np.arange(len(self._queries))
        stack = [(0, len(self._points), all_queries, np.full(len(all_queries), -1.0))]
        while stack:
            start, end, queries, bounds = stack.pop()
            search_radii = _product_to_distance(self._best[queries, 0])
            active = (
                bounds < 0
                if own_path
                else self._factor * (bounds - DISTANCE_TOLERANCE) <= search_radii
            )
            queries, bounds = queries[active], bounds[active]
            if not len(queries):
                continue
            is_leaf = end - start <= LEAF_SIZE
            node_points = self._points[start : end if is_leaf else start + 1]
            products = self._queries[queries] @ node_points.T
            unvisited = (bounds < 0) == own_path
            yield self._offer(queries[unvisited], start, products[unvisited])
            if not is_leaf:
                margins = _product_to_distance(products[:, 0]) - self._radii[start]
                middle = _split_index(start, end)
                inner_bounds = np.where(
                    margins >= 0, np.maximum(bounds, margins), bounds
                )
                outer_bounds = np.where(
                    margins < 0, np.maximum(bounds, -margins), bounds
                )
                stack += [
                    (middle, end, queries, outer_bounds),
                    (start + 1, middle, queries, inner_bounds),
                ]

    def _offer(self, queries: np.ndarray, start: int, products: np.ndarray) -> tuple:
        """Update each query's top k and return (query, point, product) arrays for the new hits."""
        self.comparisons += products.size
        has_candidate = (
            products.max(axis=1) >= self._best[queries, 0] - PRODUCT_TOLERANCE
        )
        queries = queries[has_candidate]
        products = products[has_candidate]
        num_points = products.shape[1]
        merged = np.partition(
            np.hstack([products, self._best[queries]]), num_points, axis=1
        )
        self._best[queries] = merged[:, num_points:]
        rows, columns = np.nonzero(
            products >= merged[:, [num_points]] - PRODUCT_TOLERANCE
        )
        return queries[rows], start + columns, products[rows, columns]
