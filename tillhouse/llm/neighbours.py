"""Approximate nearest neighbour search by inner product, using a distributed multi-probe LSH index.

Each table's buckets are partitioned into cells. A row is sent to one cell per table, and a query to the cells that
hold the buckets it probes. Each cell scores its candidates exactly and keeps the top k, and the lists from all tables
are merged. Neither side is broadcast, and a cell with too many rows or queries is split into a grid of tiles.

With few queries, it is cheaper to partition the rows into blocks that each build all tables locally: each row is then
shuffled once, and the queries are replicated to every block. The layout that shuffles fewer vectors is used; both
produce the same candidates and results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from tillhouse.functions.literals import Sql
from tillhouse.llm.arrays import to_list_array, expand_runs, run_offsets
from tillhouse.llm.multiprobe import MultiProbeIndex, tune_index
from tillhouse.llm.tiles import skew_aware_join, map_tiles
from tillhouse.llm.vectors import (
    FINGERPRINT,
    as_matrix,
    inner_products,
    deduplicate_vectors_by_id,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize, materialize_result

_PROBES_SCHEMA = "array<struct<cell: long, buckets: array<long>>>"
_MATCH_DTYPE = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])
_MAX_CELLS_PER_BATCH = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
# When sizing a tile, a query counts as one row, plus one for every this many buckets it probes there.
_PROBES_PER_PLACE = 128


def _top_k_matches(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top k distinct matches for each query, in rank order."""
    matches = matches[np.lexsort((matches["id"], -matches["score"], matches["query"]))]
    matches = matches[run_offsets(matches["query"], matches["id"])[:-1]]
    return matches[expand_runs(np.diff(run_offsets(matches["query"])))[1] < k]


def _iter_bucket_batches(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, sorted row indices) for each bucket of a tile, with the queries in bounded batches."""
    indices, _ = expand_runs(tile["buckets"].value_lengths().to_numpy())
    buckets = tile["buckets"].flatten().to_numpy()
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)[indices]
    order = np.argsort(buckets, kind="stable")
    indices = indices[order]
    is_query = is_query[order]
    for start, end in pairwise(run_offsets(buckets[order]).tolist()):
        if len(rows := indices[start:end][~is_query[start:end]]):
            queries = indices[start:end][is_query[start:end]]
            batch_size = max(1, _MAX_CELLS_PER_BATCH // len(rows))
            for offset in range(0, len(queries), batch_size):
                yield queries[offset : offset + batch_size], rows


def _search_tile(tile: pa.RecordBatch, dimensions: int, k: int) -> dict:
    """Return each query's top k rows. Candidates are found by matrix multiplication, then rescored exactly."""
    matrix = as_matrix(tile["vector"], dimensions)
    ids = tile["id"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    tolerance = _ROUNDING_TOLERANCE * norms * norms.max()
    top_scores = np.full((len(tile), k), -np.inf)
    top_rows = np.full((len(tile), k), -1)
    matches, candidates, num_buffered = np.empty(0, _MATCH_DTYPE), [], 0

    def rescore_and_merge() -> np.ndarray:
        query, row, approx_scores = map(np.concatenate, zip(*candidates, strict=True))
        meets_cutoff = approx_scores >= top_scores[query, 0] - tolerance[query]
        query = query[meets_cutoff]
        row = row[meets_cutoff]
        rescored = np.rec.fromarrays(
            [ids[query], ids[row], inner_products(matrix, query, row)],
            dtype=_MATCH_DTYPE,
        )
        return _top_k_matches(np.concatenate([matches, rescored]), k)

    for queries, rows in _iter_bucket_batches(tile):
        is_eligible = ids[queries, None] != ids[rows]
        # A row already found through another table must not enter the top k twice.
        positions = np.searchsorted(rows, top_rows[queries])
        query, rank = np.nonzero(rows.take(positions, mode="clip") == top_rows[queries])
        is_eligible[query, positions[query, rank]] = False
        scores = np.where(is_eligible, matrix[queries] @ matrix[rows].T, -np.inf)
        if len(improved := np.flatnonzero(scores.max(axis=1) > top_scores[queries, 0])):
            merged_scores = np.hstack([top_scores[queries[improved]], scores[improved]])
            merged_rows = np.hstack(
                [
                    top_rows[queries[improved]],
                    np.broadcast_to(rows, (len(improved), len(rows))),
                ]
            )
            best = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
            top_scores[queries[improved]] = np.take_along_axis(merged_scores, best, 1)
            top_rows[queries[improved]] = np.take_along_axis(merged_rows, best, 1)
        query, row = np.nonzero(
            is_eligible
            & (scores >= (top_scores[queries, 0] - tolerance[queries])[:, None])
        )
        candidates.append((queries[query], rows[row], scores[query, row]))
        if (num_buffered := num_buffered + len(query)) > _MAX_CELLS_PER_BATCH:
            matches, candidates, num_buffered = rescore_and_merge(), [], 0
    matches = rescore_and_merge() if candidates else matches
    offsets = run_offsets(matches["query"])
    list_columns = {
        name: to_list_array(offsets, matches[name]) for name in ("id", "score")
    }
    return {"query": matches["query"][offsets[:-1]], **list_columns}


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge a stream of top-k lists sorted by query, buffering at most k matches of one query between batches."""

    def to_ranked_batch(matches: np.ndarray) -> pa.RecordBatch:
        rank = (
            expand_runs(np.diff(run_offsets(matches["query"])))[1].astype(np.int32) + 1
        )
        return pa.record_batch(
            {
                "query_id": matches["query"],
                "rank": rank,
                **{n: matches[n] for n in ("id", "score")},
            }
        )

    pending = np.empty(0, _MATCH_DTYPE)
    for batch in batches:
        query_ids = np.repeat(batch["query"].to_numpy(), batch["id"].value_lengths())
        columns = [
            query_ids,
            *(batch[name].flatten().to_numpy() for name in ("id", "score")),
        ]
        matches = _top_k_matches(
            np.concatenate([pending, np.rec.fromarrays(columns, dtype=_MATCH_DTYPE)]), k
        )
        is_last_query = matches["query"] == query_ids[-1]
        yield to_ranked_batch(matches[~is_last_query])
        pending = matches[is_last_query]
    yield to_ranked_batch(pending)


def _search_grids(
    members: DataFrame,
    row_parts: Sql | int,
    query_parts: Sql | int,
    search_fn: Callable[[pa.RecordBatch], dict],
    k: int,
) -> DataFrame:
    """Split each `cell` into a grid of tiles covering all its query-row pairs, search them and merge the results."""
    members = with_columns(
        members,
        own=f"pmod(xxhash64(id), if(is_query, {query_parts}, {row_parts}))",
        other=f"explode(sequence(0L, if(is_query, {row_parts}, {query_parts}) - 1))",
    )
    partition_exprs = (
        "if(is_query, other, own) AS row_part",
        "if(is_query, own, other) AS query_part",
    )
    payload_columns = [
        name
        for name in ("id", "vector", "is_query", "buckets")
        if name in members.columns
    ]
    tiled = members.selectExpr("cell", *partition_exprs, *payload_columns)
    tile_matches = map_tiles(
        tiled,
        tiled.columns[:3],
        search_fn,
        "query long, id array<long>, score array<double>",
    )
    tile_matches = tile_matches.repartition("query").sortWithinPartitions("query")
    return tile_matches.mapInArrow(
        partial(_merge_top_k, k=k), "query_id long, rank int, id long, score double"
    )


def _hash_in_batches(
    vectors: pa.Array, index: MultiProbeIndex, hash_fn: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(index.probes, index.dimensions))
    batches = (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    )
    return pa.concat_arrays(
        [hash_fn(as_matrix(batch, index.dimensions)) for batch in batches]
    )


def _search_block(tile: pa.RecordBatch, index: MultiProbeIndex, k: int) -> dict:
    """Hash a tile's rows into all tables, and probe them for its queries."""

    def with_buckets(side: pa.RecordBatch) -> pa.RecordBatch:
        def compute_buckets(matrix: np.ndarray) -> pa.ListArray:
            buckets = (
                index.visits(matrix)[1]
                if side["is_query"][0].as_py()
                else index.buckets(matrix)
            )
            return to_list_array(
                np.arange(len(matrix) + 1) * buckets.shape[1], buckets.ravel()
            )

        return side.append_column(
            "buckets", _hash_in_batches(side["vector"], index, compute_buckets)
        )

    sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    return _search_tile(
        pa.concat_batches([with_buckets(side) for side in sides if len(side)]),
        index.dimensions,
        k,
    )


def _block_grid(
    index: MultiProbeIndex, rows: int, queries: int, cell_rows: int, cores: int
) -> tuple[int, int]:
    """Return row and query partition counts such that each tile fits in a task and every core gets a tile."""
    query_parts = max(
        1, math.ceil(queries * (1 + index.probes // _PROBES_PER_PLACE) / cell_rows)
    )
    return (
        max(math.ceil(rows / (2 * cell_rows)), math.ceil(cores / query_parts)),
        query_parts,
    )


def blocks_move_less(
    index: MultiProbeIndex, rows: int, queries: int, cell_rows: int, cores: int
) -> bool:
    """Return whether the block layout shuffles no more vectors than the cell layout."""
    row_parts, query_parts = _block_grid(index, rows, queries, cell_rows, cores)
    cells_per_query = min(index.probes, index.tables * math.ceil(rows / cell_rows))
    return (
        rows * query_parts + queries * row_parts
        <= rows * index.tables + queries * cells_per_query
    )


def _search_blocks(
    rows: DataFrame, queries: DataFrame, index: MultiProbeIndex, k: int, cell_rows: int
) -> DataFrame:
    """Find each query's top k rows. Both inputs should be plain scans. The search is exact if `index` has no hashes."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    grid = _block_grid(index, rows.count(), queries.count(), cell_rows, cores)
    members = with_columns(
        union_by_name(
            [
                with_columns(rows, is_query="false"),
                with_columns(queries, is_query="true"),
            ]
        ),
        cell="0L",
    )
    return _search_grids(members, *grid, partial(_search_block, index=index, k=k), k)


def _search_cells(
    rows: DataFrame, queries: DataFrame, index: MultiProbeIndex, k: int, cell_rows: int
) -> DataFrame:
    """Run the same search as `_search_blocks`, with each table's buckets partitioned into cells."""
    cells_per_table = max(1, math.ceil(rows.count() / cell_rows))
    entries = union_by_name(
        [
            _with_probe_buckets(rows, index, cells_per_table, False),
            _with_probe_buckets(queries, index, cells_per_table, True),
        ]
    )
    members = materialize(entries).selectExpr(
        "id", "vector", "is_query", "inline(visits)"
    )
    grid_sizes = aggregate(
        members,
        "cell",
        row_parts=f"greatest(1, ceil(count_if(NOT is_query) / {2 * cell_rows}))",
        query_parts=f"greatest(1, ceil(sum(if(is_query, 1 + size(buckets) DIV {_PROBES_PER_PLACE}, 0)) / {cell_rows}))",
    )
    members = skew_aware_join(
        members,
        materialize(grid_sizes.filter("row_parts * query_parts > 1")),
        "cell",
        "left",
        "id",
    )
    search_fn = partial(_search_tile, dimensions=index.dimensions, k=k)
    return _search_grids(
        members, "coalesce(row_parts, 1)", "coalesce(query_parts, 1)", search_fn, k
    )


def _with_probe_buckets(
    vectors: DataFrame, index: MultiProbeIndex, cells_per_table: int, is_query: bool
) -> DataFrame:
    """Add the buckets that each row hashes to, or that each query probes, grouped by cell."""

    def group_buckets_by_cell(matrix: np.ndarray) -> pa.ListArray:
        tables, buckets = (
            index.visits(matrix)
            if is_query
            else (np.arange(index.tables), index.buckets(matrix))
        )
        cells = tables * cells_per_table + buckets % max(cells_per_table, 1)
        order = np.argsort(cells, axis=1, kind="stable")
        cells, buckets = (
            np.take_along_axis(values, order, 1).ravel() for values in (cells, buckets)
        )
        vector_indices = np.repeat(np.arange(len(matrix)), order.shape[1])
        offsets = run_offsets(vector_indices, cells)
        cell_buckets = pa.StructArray.from_arrays(
            [cells[offsets[:-1]], to_list_array(offsets, buckets)], ["cell", "buckets"]
        )
        return to_list_array(run_offsets(vector_indices[offsets[:-1]]), cell_buckets)

    def hash_batch(batch: pa.Array) -> pa.Array:
        return _hash_in_batches(batch, index, group_buckets_by_cell)

    return vectors.withColumns(
        {
            "is_query": lit(is_query),
            "visits": arrow_udf(hash_batch, _PROBES_SCHEMA)("vector"),
        }
    )


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector. Identical vectors tie, so the rest can never reach the top k."""
    rows = with_columns(rows, fingerprint=FINGERPRINT)
    ranked = project(
        rows,
        "fingerprint",
        last="id",
        copy="row_number() OVER (PARTITION BY fingerprint ORDER BY id)",
    )
    cutoff_ids = materialize(ranked.filter(f"copy = {k + 1}").drop("copy"))
    if not cutoff_ids.isEmpty():
        rows = skew_aware_join(rows, cutoff_ids, "fingerprint", "left", "id").filter(
            "last IS NULL OR id <= last"
        )
    return rows.select("id", "vector")


def _find_exact_neighbours(
    rows: DataFrame, sample: DataFrame, exact_matches: DataFrame, dimensions: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Collect the vectors of a bounded query sample, and of each query's true neighbours, to the driver."""
    sample_matches = exact_matches.join(sample.toDF("query_id", "query"), "query_id")
    pairs = (
        rows.join(broadcast(sample_matches), "id")
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    offsets = run_offsets(pairs["query_id"].to_numpy())
    queries, neighbours = (
        as_matrix(pairs[name].combine_chunks(), dimensions)
        for name in ("query", "vector")
    )
    return queries[offsets[:-1]], [
        neighbours[start:end] for start, end in pairwise(offsets)
    ]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    tuning_queries: int = 128,
    tables: int = 12,
    max_probes: int = 1536,
    cell_rows: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate k nearest rows as `query_id`, one-based `rank`, the row's id and exact `score`.

    Similarity is the double-precision inner product, ties go to the smaller id, and a query never matches the row with
    the same id. Every row is indexed. The index is tuned to reach the target `recall` against brute-force results for
    at most `tuning_queries` queries. A query whose probes find fewer than k rows falls back to brute force, so it has
    fewer than k results only if there are too few rows. `cell_rows` bounds the memory used per task.

    Both DataFrames need an id and a vector column; other columns are ignored. Null ids are dropped, as are vectors that
    are null, empty or zero or have a null or non-finite component. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. If either input is empty, so is the result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "At least one neighbour must be asked for, and the recall lies in (0, 1]."
        )

    def build_result() -> DataFrame:
        rows, valid_queries = (
            deduplicate_vectors_by_id(df, id_column, vector_column).dropna()
            for df in (embeddings, queries)
        )
        rows = materialize(_drop_excess_duplicates(rows, k))
        valid_queries = materialize(valid_queries)
        norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x, total -> sqrt(total))"
        all_vectors = union_by_name(
            [with_columns(rows, length=norm_expr), valid_queries]
        )
        stats_exprs = (
            "count(length)",
            "count_if(length IS NULL)",
            "max(length)",
            "max(size(vector))",
        )
        row_count, query_count, max_norm, dimensions = all_vectors.selectExpr(
            *stats_exprs
        ).first()
        base_index = MultiProbeIndex(
            dimensions or 1, max_norm or 1.0, tables, 0, 1.0, max_probes, seed
        )
        search_exact = partial(
            _search_blocks,
            rows,
            index=replace(base_index, tables=1, probes=1),
            k=k,
            cell_rows=cell_rows,
        )

        sample = materialize(
            valid_queries.orderBy(xxhash64("id")).limit(tuning_queries)
        )
        index = tune_index(
            base_index,
            *_find_exact_neighbours(
                rows, sample, search_exact(sample), base_index.dimensions
            ),
            row_count,
            recall,
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        search_fn = (
            _search_blocks
            if blocks_move_less(index, row_count, query_count, cell_rows, cores)
            else _search_cells
        )
        matches = materialize(search_fn(rows, valid_queries, index, k, cell_rows))

        complete_ids = matches.filter(f"rank = {k}").select("query_id")
        if complete_ids.count() == query_count:
            return matches
        incomplete_queries = valid_queries.join(
            complete_ids.toDF("id"), "id", "left_anti"
        )
        return union_by_name(
            [
                matches.join(complete_ids, "query_id", "left_semi"),
                search_exact(materialize(incomplete_queries)),
            ]
        )

    return materialize_result(embeddings.sparkSession, build_result).withColumnRenamed(
        "id", id_column
    )
