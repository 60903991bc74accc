from itertools import product

import numpy as np
import pytest

from tests.llm.support import make_conflicting_columns, make_embeddings_df, run_sql
from tests.support import collect_sorted_tuples
from tillhouse.llm import neighbours, queries
from tillhouse.llm.arrays import mix64
from tillhouse.llm.multiprobe import MultiProbeIndex, tune_index
from tillhouse.llm.neighbours import blocks_move_less, nearest_neighbours
from tillhouse.llm.vectors import normalize_rows


def inner_product(a, b):
    return float(np.cumsum(np.multiply(a, b, dtype=float))[-1])


def assert_valid_neighbours(results, vectors, query_ids, k):
    """Assert that each query has `k` correctly ordered results with exact scores, and overall recall is at least 90%."""
    assert [row[:2] for row in results] == list(
        product(sorted(query_ids), range(1, k + 1))
    )
    hits = 0
    for query_id in query_ids:
        exact_ranking = sorted(
            (-inner_product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        actual_ranking = [
            (-score, vec_id)
            for row_query_id, _, vec_id, score in results
            if row_query_id == query_id
        ]
        assert actual_ranking == sorted(set(actual_ranking) & set(exact_ranking))
        hits += len(set(actual_ranking) & set(exact_ranking[:k]))
    assert hits >= 0.9 * k * len(query_ids)


def test_recall_on_embeddings_table(spark, data_dir):
    vectors = dict(
        run_sql("SELECT vec_id, embedding FROM embeddings", data_dir).fetchall()
    )
    results = collect_sorted_tuples(queries.nearest_embeddings(spark, data_dir))
    assert_valid_neighbours(
        results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )


@pytest.mark.parametrize("in_blocks", [True, False])
def test_recall_beyond_tuning_sample_with_varying_norms_dense_cluster_and_duplicates(
    spark, as_on_a_cluster, monkeypatch, in_blocks
):
    monkeypatch.setattr(neighbours, "blocks_move_less", lambda *args: in_blocks)
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((900, 16)) * rng.uniform(0.3, 2, (900, 1))
    vectors = np.vstack(
        [
            base_vectors,
            2 * base_vectors[0] + rng.normal(0, 0.01, (400, 16)),
            3 * base_vectors[[1] * 200],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        10,
        tuning_queries=60,
        cell_rows=100,
    )
    assert_valid_neighbours(
        collect_sorted_tuples(result_df),
        dict(enumerate(vectors)),
        range(0, len(vectors), 10),
        10,
    )


def test_results_are_independent_of_partitioning_strategy(spark, monkeypatch):
    embeddings_df = make_embeddings_df(
        spark,
        np.random.default_rng(1).standard_normal((800, 8)).round().astype(np.float32),
    )
    results = []
    for in_blocks in (True, False):
        monkeypatch.setattr(
            neighbours, "blocks_move_less", lambda *args, in_blocks=in_blocks: in_blocks
        )
        results.append(
            collect_sorted_tuples(
                nearest_neighbours(
                    embeddings_df,
                    embeddings_df.filter("vec_id % 10 = 0"),
                    10,
                    cell_rows=150,
                )
            )
        )
    assert results[0] == results[1] and len(results[0]) == 800


def test_block_partitioning_shuffles_less_only_for_few_queries():
    index = MultiProbeIndex(768, 1.0, 12, 8, 1.0, 360)
    assert blocks_move_less(
        index, rows=10**9, queries=3000, cell_rows=10_000, cores=4000
    )
    assert not blocks_move_less(
        index, rows=10**9, queries=10**7, cell_rows=10_000, cores=4000
    )


def test_buckets_are_probed_in_distance_order():
    index = MultiProbeIndex(8, 1.0, 1, 4, 1.5, 20)
    query = np.random.default_rng(2).standard_normal((1, 8))
    ((base_key,),), ((offsets,),), (key_steps,) = index._project(
        np.append(normalize_rows(query), [[0]], axis=1)
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
    distances = np.square(
        np.where(perturbations < 0, offsets, 1 - offsets) * (perturbations != 0)
    ).sum(axis=1)
    buckets = mix64(
        base_key + (perturbations.view(np.uint64) * key_steps).sum(axis=1)
    ).view(np.int64)
    assert (
        index.visits(query)[1][0].tolist()
        == buckets[np.argsort(distances)[:20]].tolist()
    )


def test_tuned_index_yields_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(3)
    vectors = normalize_rows(
        rng.standard_normal((300, 32)).repeat(10, 0) + rng.normal(0, 0.2, (3000, 32))
    )
    query_vectors = vectors[:600:10]
    true_neighbours = [vectors[i + 1 : i + 10] for i in range(0, 600, 10)]
    index = tune_index(
        MultiProbeIndex(32, 1.0, 12, 0, 1.0, 600),
        query_vectors,
        true_neighbours,
        10**8,
        0.95,
    )
    assert (
        np.mean(
            [
                np.isin(index.buckets(vectors), probed_buckets).any(axis=1).mean()
                for probed_buckets in index.visits(query_vectors)[1]
            ]
        )
        < 0.03
    )


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (6, [1, 0]),
        (7, [2, 5]),
        (8, [2]),
        (8, [2]),
        (9, [-1, 0]),
        (None, [9, 9]),
    ]
    ids, vectors = zip(*rows)
    embeddings_df = make_embeddings_df(
        spark,
        vectors,
        ids,
        **make_conflicting_columns(len(rows), "id", "rank", "score", "query_id"),
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id <= 6"), 5
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_tuples(result_df) == [
        (6, 1, 7, 2.0),
        (6, 2, 8, 2.0),
        (6, 3, 9, -1.0),
    ]


def test_handles_empty_embeddings_or_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    assert (
        collect_sorted_tuples(nearest_neighbours(empty_df, single_row_df))
        == collect_sorted_tuples(nearest_neighbours(empty_df, empty_df))
        == []
    )
