"""The in-memory part of a vector index: balanced centroids and a search graph over them."""

import numpy as np

NUM_NEIGHBOUR_LINKS = 12
SPLIT_ITERATIONS = 6
BATCH_ROWS = 512


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, using bisecting k-means."""
    centre = sample.mean(axis=0)
    if num_clusters <= 1 or (sample == sample[0]).all():
        return centre[None]
    split_index = len(sample) * (num_clusters // 2) // num_clusters
    direction = sample[squared_distances(sample, centre).argmax()] - centre
    for _ in range(SPLIT_ITERATIONS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = (low, num_clusters // 2), (high, num_clusters - num_clusters // 2)
    return np.concatenate([fit_balanced_centroids(*half) for half in halves])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances along the last axis."""
    difference = left - right
    return np.einsum("...i,...i->...", difference, difference)


class CentroidGraph:
    """A nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ...

    Centroids are in bisection order, so the skip links reach every branch and keep the graph
    connected no matter how far apart the clusters are.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_centroids = len(centroids)
        centred = centroids - centroids.mean(axis=0)
        sq_norms = squared_distances(centred, 0)
        skip_offsets = 2 ** np.arange(num_centroids.bit_length())
        self._links = np.repeat(
            np.arange(num_centroids)[:, None],
            NUM_NEIGHBOUR_LINKS + 1 + len(skip_offsets),
            axis=1,
        )
        for node, centroid in enumerate(centred):
            ranked = np.argpartition(
                sq_norms - centred @ (2 * centroid),
                min(NUM_NEIGHBOUR_LINKS, num_centroids - 1),
            )
            links = np.union1d(
                ranked[: NUM_NEIGHBOUR_LINKS + 1], (node + skip_offsets) % num_centroids
            )
            self._links[node, : len(links)] = links

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search. Return centroid ids and distances, nearest first."""
        shape = len(vectors), min(beam, len(self.centroids))
        nodes = np.zeros(shape, int)
        sq_distances = np.full(shape, np.inf)
        unexpanded = np.zeros(shape, bool)
        sq_distances[:, 0], unexpanded[:, 0] = (
            squared_distances(vectors, self.centroids[0]),
            True,
        )
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            slot = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, slot] = False
            links = self._links[nodes[rows, slot]]
            is_new = ~visited[rows[:, None], links]
            visited[rows[:, None], links] = True
            link_sq_distances = np.full(links.shape, np.inf)
            queries = vectors[rows[np.nonzero(is_new)[0]]]
            link_sq_distances[is_new] = squared_distances(
                queries, self.centroids[links[is_new]]
            )
            best = np.argsort(
                np.hstack((sq_distances[rows], link_sq_distances)), kind="stable"
            )[:, : shape[1]]
            for current, candidates in (
                (nodes, links),
                (sq_distances, link_sq_distances),
                (unexpanded, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack((current[rows], candidates)), best, axis=1
                )
        return nodes, np.sqrt(sq_distances)

    def home_lists(
        self, vectors: np.ndarray, replicas: int, max_ratio: float
    ) -> list[np.ndarray]:
        """Assign each vector to its nearest posting list, replicating boundary vectors to others.

        A centroid that is closer to an already selected centroid than to the vector is used only
        as a last resort, because a search that probes one of the two usually probes both.
        """
        assignments = []
        for start in range(0, len(vectors), BATCH_ROWS):
            nodes, distances = self.search(
                vectors[start : start + BATCH_ROWS], 2 * replicas
            )
            candidates = self.centroids[nodes]
            redundant = np.zeros(nodes.shape, bool)
            for rank in range(1, nodes.shape[1]):
                pair_sq_distances = squared_distances(
                    candidates[:, :rank], candidates[:, rank, None]
                )
                closer = pair_sq_distances < distances[:, rank, None] ** 2
                redundant[:, rank] = (closer & ~redundant[:, :rank]).any(axis=1)
            too_far = distances > max_ratio * distances[:, :1]
            order = np.argsort(2 * too_far + redundant, kind="stable")[:, :replicas]
            nodes, too_far = (
                np.take_along_axis(x, order, axis=1) for x in (nodes, too_far)
            )
            assignments += [
                list_ids[~excluded] for list_ids, excluded in zip(nodes, too_far)
            ]
        return assignments

    def lists_to_read(
        self, vectors: np.ndarray, max_ratio: float, at_least: int
    ) -> list[np.ndarray]:
        """Return each vector's posting lists to probe: those within ``max_ratio`` of the nearest.

        The ratio is relative to the distance to the nearest list. The beam width doubles until the
        search goes beyond that range, so the number of lists is not capped.
        """
        probe_lists = [None] * len(vectors)
        for start in range(0, len(vectors), BATCH_ROWS):
            rows = np.arange(start, min(start + BATCH_ROWS, len(vectors)))
            beam = 8 * at_least
            while len(rows):
                nodes, distances = self.search(vectors[rows], beam)
                selected = distance_ratios(distances) <= max_ratio
                selected[:, :at_least] = True
                for row, list_ids, mask in zip(rows, nodes, selected):
                    probe_lists[row] = list_ids[mask]
                rows = rows[selected[:, -1] & (beam < len(self.centroids))]
                beam = 2 * beam
        return probe_lists


def distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide each row's distances by the row minimum, handling a minimum of zero."""
    nearest = distances.min(axis=-1, keepdims=True)
    fallback = np.where(distances > nearest, np.inf, 1.0)
    return np.divide(distances, nearest, out=fallback, where=nearest > 0)
