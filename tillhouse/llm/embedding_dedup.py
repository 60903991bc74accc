"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits on its own random hyperplane, and vectors close to that plane are routed to both children. A tree
is a pure function of its seed, so there is nothing to fit or store, and the probability of finding a pair does not
depend on the rest of the data.

Each vector is assigned to dozens of leaves, so only its sketch is shuffled: the signs of some random projections, whose
Hamming distance is proportional to the angle between two vectors (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002). Candidates with a close sketch in the same leaf are then fetched and verified by exact
cosine similarity, and the links are merged into connected components. An oversized leaf, such as one holding a large
group of near-duplicates, is compared in tiles.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    mix64,
)
from tillhouse.llm.texts import text_bytes
from tillhouse.llm.tiles import replicate_to_tiles, skew_aware_join, map_tiles
from tillhouse.llm.vectors import (
    FINGERPRINT,
    as_matrix,
    inner_products,
    rescale_rows,
    normalize_rows,
    deduplicate_vectors_by_id,
)
from tillhouse.operators.components import (
    find_component_roots,
    local_connected_components,
)
from tillhouse.operators.joins import build_key_filter
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize, materialize_result

_NUM_DIRECTIONS = 2048
_MIN_DEPTH = 3
_MIN_TREES = 8
_MAX_CELLS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_TILE_KEYS = ("leaf", "low", "high")
# Minimum and maximum sketch size in 64-bit words. Within this range, sketches use about one bit per dimension.
_SKETCH_WORDS = (2, 16)
# Fraction of the false-negative budget allocated to the sketches; the trees get the rest.
_SKETCH_MISS_RATE = 0.01


class SpillForest:
    """Random-projection trees sized so that `rows` evenly distributed vectors give about `leaf_rows` per leaf.

    Each split routes a fraction `spill` of its vectors to both children. The number of trees is chosen so that a pair
    at cosine similarity `threshold` shares no leaf with probability at most `miss_rate`.
    """

    def __init__(
        self,
        rows: int,
        dimensions: int,
        threshold: float,
        leaf_rows: int,
        spill: float,
        miss_rate: float,
        seed: int,
    ):
        self.dimensions, self.seed = dimensions, seed
        self.margin = NormalDist().inv_cdf(0.5 + spill / 2)
        self.depth = max(
            _MIN_DEPTH, math.ceil(math.log(max(rows, 1) / leaf_rows, 2 / (1 + spill)))
        )
        tree_miss_rate = 1 - (1 - self._parting_chance(threshold)) ** self.depth
        self.trees = max(
            _MIN_TREES,
            math.ceil(math.log(miss_rate) / math.log(max(tree_miss_rate, 1e-12))),
        )
        self.leaves_per_vector = self.trees * (1 + spill) ** self.depth

    def _parting_chance(self, cosine: float) -> float:
        """Estimate the probability that one split separates a pair with the given cosine similarity.

        A pair is separated if half its difference projects further than its midpoint plus the margin.
        """
        midpoint = NormalDist(0, math.sqrt((1 + cosine) / 2))
        half_difference = NormalDist(0, math.sqrt(max(1 - cosine, 1e-12) / 2))
        offsets = midpoint.quantiles(1000)
        return sum(
            2 * half_difference.cdf(-abs(offset) - self.margin) for offset in offsets
        ) / len(offsets)

    def leaves(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's leaf ids across all trees. A node's id is a hash of its path."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (_NUM_DIRECTIONS, self.dimensions)
        )
        batch_size = max(
            1, int(_MAX_CELLS_PER_BATCH / (self.dimensions * self.leaves_per_vector))
        )
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return pa.concat_arrays(
            [
                self._descend(as_matrix(batch, self.dimensions), directions)
                for batch in batches
            ]
        )

    def _descend(self, matrix: np.ndarray, directions: np.ndarray) -> pa.ListArray:
        unit_vectors = normalize_rows(matrix)
        row, tree = expand_runs(np.full(len(unit_vectors), self.trees))
        node = mix64(tree.astype(np.uint64) + GOLDEN_GAMMA)
        for _ in range(self.depth):
            projection = np.einsum(
                "ij,ij->i",
                unit_vectors[row],
                directions[node % np.uint64(_NUM_DIRECTIONS)],
            )
            parent_idx, branch = np.nonzero(
                np.stack([projection <= self.margin, projection > -self.margin], axis=1)
            )
            row = row[parent_idx]
            node = mix64(node[parent_idx] + GOLDEN_GAMMA + branch.astype(np.uint64))
        return to_list_array(lengths_to_offsets(np.bincount(row)), node.view(np.int64))


class SignSketcher:
    """Builds sign random projection (SimHash) sketches.

    At cosine similarity `threshold`, the Hamming distance exceeds `max_distance` with probability at most `miss_rate`.
    """

    def __init__(self, dimensions: int, threshold: float, miss_rate: float, seed: int):
        self.dimensions, self.seed = dimensions, seed
        self.bits = 64 * int(np.clip(math.ceil(dimensions / 64), *_SKETCH_WORDS))
        mismatch_prob = math.acos(min(threshold, 1 - _ROUNDING_TOLERANCE)) / math.pi
        distance_pmf = np.ones(1)
        for _ in range(self.bits):
            distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
        self.max_distance = (
            int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > miss_rate)) - 1
        )

    def sketches(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's sketch as bytes. The projections are independent of a forest's with the same seed."""
        directions = np.random.default_rng([self.seed, self.bits]).standard_normal(
            (self.dimensions, self.bits)
        )
        batch_size = max(1, _MAX_CELLS_PER_BATCH // max(directions.shape))
        batches = (
            as_matrix(vectors[start : start + batch_size], self.dimensions)
            for start in range(0, len(vectors), batch_size)
        )
        signs = np.concatenate(
            [np.packbits(rescale_rows(batch) @ directions > 0) for batch in batches]
        )
        sketches = pa.Array.from_buffers(
            pa.binary(self.bits // 8), len(vectors), [None, pa.py_buffer(signs)]
        )
        return sketches.cast(pa.binary())


def _split_tile_blocks(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of the tile's two blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    ]


def _find_candidates(tile: pa.RecordBatch, max_distance: int) -> dict | None:
    """Compare the tile's blocks and return the rows whose sketch is within `max_distance` bits of another row's."""
    low, high = _split_tile_blocks(tile)
    distances = np.zeros((len(low), len(high)), np.uint16)
    for word in (
        np.frombuffer(text_bytes(tile["sketch"])[0].tobytes(), np.uint64)
        .reshape(len(tile), -1)
        .T
    ):
        distances += np.bitwise_count(word[low, None] ^ word[high])
    is_close = (distances <= max_distance) & (low[:, None] != high)
    if not len(
        candidates := np.union1d(low[is_close.any(axis=1)], high[is_close.any(axis=0)])
    ):
        return None
    return {name: tile[name].take(candidates) for name in (*_TILE_KEYS, "block", "id")}


def _find_similar_pairs(
    tile: pa.RecordBatch, dimensions: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    matrix = rescale_rows(as_matrix(tile["vector"], dimensions))
    all_rows = np.arange(len(tile))
    norms = np.sqrt(inner_products(matrix, all_rows, all_rows))
    unit_vectors = matrix / norms[:, None]
    low, high = _split_tile_blocks(tile)
    cosines = unit_vectors[low] @ unit_vectors[high].T
    left, right = np.nonzero(cosines >= threshold - _ROUNDING_TOLERANCE)
    is_link = cosines[left, right] >= threshold + _ROUNDING_TOLERANCE
    left, right = low[left], high[right]
    borderline = left[~is_link], right[~is_link]
    is_link[~is_link] = (
        inner_products(matrix, *borderline)
        / (norms[borderline[0]] * norms[borderline[1]])
        >= threshold
    )
    if tile["low"][0] == tile["high"][0]:
        is_link &= left < right
    return left[is_link], right[is_link]


def _shares_earlier_leaf(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a lower id.

    A pair is counted only in its lowest shared leaf, so pairs never need to be emitted for deduplication.
    """
    row, _ = expand_runs(tile["leaves"].value_lengths().to_numpy())
    leaves = tile["leaves"].flatten().to_numpy()
    is_relevant = (leaves < tile["leaf"][0].as_py()) & (
        np.bincount(np.append(left, right), minlength=len(tile))[row] > 0
    )
    earlier_leaves, bit_idx = np.unique(leaves[is_relevant], return_inverse=True)
    leaf_bitsets = np.zeros((len(tile), len(earlier_leaves) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        leaf_bitsets,
        (row[is_relevant], bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    shares_leaf = np.zeros(len(left), bool)
    for bits in leaf_bitsets.T:
        shares_leaf |= (bits[left] & bits[right]) != 0
    return shares_leaf


def _find_tile_links(
    tile: pa.RecordBatch, dimensions: int, threshold: float
) -> dict | None:
    """Return each linked vector's link count and connected-component root within the tile."""
    left, right = _find_similar_pairs(tile, dimensions, threshold)
    if not len(left):
        return None
    is_new = ~_shares_earlier_leaf(tile, left, right)
    left, right = left[is_new], right[is_new]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    linked = np.flatnonzero(link_counts)
    parent = ids[local_connected_components(len(tile), left, right)]
    return {
        "id": ids[linked],
        "links": link_counts[linked].astype(np.int64),
        "parent": parent[linked],
    }


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return each `id` with a duplicated vector, along with its group's smallest id (`first`) and size (`copies`)."""
    valid = fingerprints.filter("size > 0").select("id", "fingerprint")
    duplicates = materialize(
        aggregate(valid, "fingerprint", first="min(id)", copies="count(*)").filter(
            "copies > 1"
        )
    )
    return materialize(
        skew_aware_join(valid, duplicates, "fingerprint", "inner", "id").drop(
            "fingerprint"
        )
    )


def _screen_candidates(
    indexed: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Replicate sketches to the tiles of their leaves and select each tile's candidates by Hamming distance."""
    members = project(indexed, "id", "sketch", leaf="explode(leaves)")
    oversized = materialize(
        aggregate(members, "leaf", blocks=f"ceil(count(*) / {block_rows})").filter(
            "blocks > 1"
        )
    )
    members = with_columns(
        skew_aware_join(members, oversized, "leaf", "left", "id"),
        blocks="coalesce(blocks, 1)",
    )
    tiled = replicate_to_tiles(
        with_columns(members, block="pmod(xxhash64(id, leaf), blocks)"), "blocks"
    ).drop("blocks")
    screen_tile = partial(_find_candidates, max_distance=max_distance)
    return materialize(
        map_tiles(
            tiled,
            _TILE_KEYS,
            screen_tile,
            "leaf long, low long, high long, block long, id long",
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    indexed: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
) -> DataFrame:
    """Fetch full vectors for the candidates only, and verify each tile's links by exact cosine similarity."""
    filter_to_candidates = build_key_filter(
        materialize(candidates.select("id").distinct()), "id"
    )
    tiled = candidates.join(filter_to_candidates(indexed), "id").join(
        filter_to_candidates(vectors), "id"
    )
    verify_tile = partial(_find_tile_links, dimensions=dimensions, threshold=threshold)
    return materialize(
        map_tiles(tiled, _TILE_KEYS, verify_tile, "id long, links long, parent long")
    )


def _build_duplicate_groups(ids: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Compute each id's link count and component. Exact duplicates inherit the links of their `first` id."""
    roots = find_component_roots(tile_links, "id", "parent").toDF("id", "root")
    link_summary = (
        aggregate(tile_links, "id", links="sum(links)")
        .join(roots, "id", "left")
        .withColumnRenamed("id", "first")
    )
    labeled = with_columns(
        skew_aware_join(ids, link_summary, "first", "left", "id"),
        root="coalesce(root, first)",
    )
    return project(
        labeled,
        "id",
        n_links="coalesce(links, 0) + copies - 1",
        component_id="root",
        kept="root <=> id",
    )


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    spill: float = 0.08,
    leaf_rows: int = 512,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per id with `n_links`, `component_id` (the component's smallest id) and `kept` (true for that id).

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. There are no false
    positives. A pair exactly at the threshold is missed with probability at most `miss_rate`, and more similar pairs
    far less often. Identical vectors are always linked; they are identified by a 128-bit hash and processed once.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Shorter vectors are
    zero-padded. Duplicate ids are reduced to their greatest valid vector, and rows with a null id produce a single
    unlinked row. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 <= spill < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "The threshold lies in (0, 1], the spill in [0, 1) and the miss rate in (0, 1)."
        )

    def build_groups() -> DataFrame:
        vectors = deduplicate_vectors_by_id(embeddings, id_column, vector_column)
        fingerprints = materialize(
            project(vectors, "id", fingerprint=FINGERPRINT, size="array_size(vector)")
        )
        n_rows, dimensions = fingerprints.selectExpr(
            "count(size)", "coalesce(max(size), 1)"
        ).first()
        forest = SpillForest(
            n_rows,
            dimensions,
            threshold,
            leaf_rows,
            spill,
            miss_rate * (1 - _SKETCH_MISS_RATE),
            seed,
        )
        sketcher = SignSketcher(
            dimensions, threshold, miss_rate * _SKETCH_MISS_RATE, seed
        )
        exact_duplicates = _find_exact_duplicates(fingerprints)

        def add_duplicate_info(df: DataFrame) -> DataFrame:
            return with_columns(
                df.join(exact_duplicates, "id", "left"),
                first="coalesce(first, id)",
                copies="coalesce(copies, 1)",
            )

        indexed = vectors.dropna().select(
            "id",
            arrow_udf(forest.leaves, "array<long>")("vector").alias("leaves"),
            arrow_udf(sketcher.sketches, "binary")("vector").alias("sketch"),
        )
        indexed = materialize(
            add_duplicate_info(indexed).filter("id = first").drop("first")
        )
        candidates = _screen_candidates(indexed, sketcher.max_distance, 2 * leaf_rows)
        tile_links = _verify_candidates(
            candidates, indexed.drop("sketch"), vectors, dimensions, threshold
        )
        return _build_duplicate_groups(
            add_duplicate_info(fingerprints.select("id")), tile_links
        )

    return materialize_result(embeddings.sparkSession, build_groups).withColumnRenamed(
        "id", id_column
    )
