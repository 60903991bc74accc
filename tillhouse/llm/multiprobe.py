"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Each hash is floor((a . x + b) / w) with Gaussian a (Datar, Immorlica, Indyk and Mirrokni, 2004), and a table's bucket
is a tuple of hashes. A query also probes buckets that differ from its own by one in some hashes. Probes are ordered by
the sum of squared distances to the slot boundaries crossed, which ranks them by probability of containing a neighbour
(Lv, Josephson, Wang, Charikar and Li, "Multi-Probe LSH", 2007).

An extra component maps all rows onto the unit sphere, where the nearest row is the one with the largest inner product
(Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import mix64
from tillhouse.llm.vectors import normalize_rows

# Candidate bucket widths, as multiples of the typical distance between a query and a true neighbour.
_WIDTHS = (2.0, 3.0)
_MAX_HASHES = 24
# Probing a bucket costs about as much as scoring this many rows.
_ROWS_PER_PROBE = 50


@dataclass(frozen=True)
class MultiProbeIndex:
    """LSH index parameters, from which every task derives the same hash functions."""

    dimensions: int
    longest: float
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys per point and table, fractional offsets within each hash slot, and the key multipliers."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal((self.dimensions + 1, math.prod(shape)))
        projections = (points @ directions).reshape(
            len(points), *shape
        ) / self.width + rng.random(shape)
        multipliers, table_salts = (
            rng.integers(0, 1 << 64, size, np.uint64) for size in (shape, self.tables)
        )
        slots = np.floor(projections)
        return (
            table_salts
            + (slots.astype(np.int64).view(np.uint64) * multipliers).sum(axis=2),
            projections - slots,
            multipliers,
        )

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket in each table."""
        scaled = rows / self.longest
        extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return mix64(self._project(np.column_stack([scaled, extra_component]))[0]).view(
            np.int64
        )

    def visits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tables and buckets of each query's probe sequence, best first and limited to `probes`."""
        keys, fractions, multipliers = self._project(
            np.column_stack([normalize_rows(queries), np.zeros(len(queries))])
        )
        keys, costs = keys[:, :, None], np.zeros((*keys.shape, 1), np.float32)
        probes_per_table = math.ceil(self.probes / self.tables)
        for i in range(self.hashes):
            fraction = fractions[:, :, i, None].astype(np.float32)
            step = multipliers[:, i, None]
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - step, keys + step], axis=2)
            # Costs only grow with further hashes, so a perturbation pruned here could never be among the best.
            best = np.argsort(costs, axis=2, kind="stable")[:, :, :probes_per_table]
            costs = np.take_along_axis(costs, best, 2)
            keys = np.take_along_axis(keys, best, 2)
        order = np.argsort(costs.reshape(len(queries), -1), axis=1, kind="stable")[
            :, : self.probes
        ]
        buckets = mix64(np.take_along_axis(keys.reshape(len(queries), -1), order, 1))
        return order // costs.shape[2], buckets.view(np.int64)


def _probe_ranks(probe_sequence: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return each bucket's one-based rank in a query's probe sequence, or infinity if it is not probed."""
    order = np.argsort(probe_sequence)
    positions = order.take(
        np.searchsorted(probe_sequence, buckets, sorter=order), mode="clip"
    )
    return np.where(probe_sequence[positions] == buckets, positions + 1, np.inf)


def tune_index(
    base_index: MultiProbeIndex,
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    row_count: int,
    recall: float,
) -> MultiProbeIndex:
    """Return the cheapest index that reaches the target `recall` on `queries` within `base_index.probes` probes.

    Cost is estimated from the probe count and from how often the sample's own vectors fall in the probed buckets. If
    no index qualifies, the result has no hashes: its single bucket makes the search exact.
    """
    best_index = replace(base_index, tables=1, hashes=0, probes=1)
    best_cost = math.inf
    if not neighbours:
        return best_index
    cosines = [
        vectors @ query / base_index.longest
        for query, vectors in zip(normalize_rows(queries), neighbours, strict=True)
    ]
    distance = math.sqrt(max(2 - 2 * np.quantile(np.concatenate(cosines), 0.2), 1e-6))
    for factor in _WIDTHS:
        for hashes in range(2, _MAX_HASHES + 1, 2):
            index = replace(base_index, hashes=hashes, width=factor * distance)
            _, sequences = index.visits(queries)
            neighbour_buckets = np.split(
                index.buckets(np.concatenate(neighbours)),
                np.cumsum(list(map(len, neighbours)))[:-1],
            )
            hit_ranks = np.concatenate(
                [
                    _probe_ranks(*pair).min(axis=1)
                    for pair in zip(sequences, neighbour_buckets, strict=True)
                ]
            )
            required_probes = np.sort(hit_ranks)[math.ceil(recall * len(hit_ranks)) - 1]
            if math.isinf(required_probes):
                break
            probes = index.tables * math.ceil(required_probes / index.tables)
            sample_buckets = index.buckets(queries)
            mean_hits = np.mean(
                [
                    np.count_nonzero(_probe_ranks(sequence, sample_buckets) <= probes)
                    for sequence in sequences
                ]
            )
            if (
                cost := mean_hits * row_count / len(queries) + _ROWS_PER_PROBE * probes
            ) < best_cost:
                best_index = replace(index, probes=probes)
                best_cost = cost
    return best_index
